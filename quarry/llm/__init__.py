"""Preparation of text corpora for training language models.

One module per job: URL filtering, language identification, benchmark
decontamination, secret scanning, repeated-passage removal, embedding
near-duplicates, toxicity scoring, source mixing, chat formatting, the n-gram
similarity join, token files, token alignment and dataset manifests. ``queries``
applies each to a folder of tables.
"""
