"""Corpus operators for language-model training data: scans, filters, joins and tokenisation of documents."""
