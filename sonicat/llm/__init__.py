"""Preparing web-scale text for training language models, as Spark jobs."""
