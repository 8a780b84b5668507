SELECT id, data FROM app_usage
