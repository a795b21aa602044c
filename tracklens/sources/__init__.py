"""Readers and writers: the audio corpus, feature documents, the service's tables."""
