"""Readers and writers for manifests, archives, text logs, feature exports and stored tables."""
