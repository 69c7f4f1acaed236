"""Readers and writers: the measurement store, recording archives, flat exports, saved models."""
