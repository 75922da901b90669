"""Readers and writers for text files, XML documents, persisted results and catalog tables."""
