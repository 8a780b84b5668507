SELECT topic, partition, "offset", key, value, ts AT TIME ZONE 'UTC' AS ts FROM topic_records
