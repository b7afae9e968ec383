"""Operators that prepare text corpora for language-model training: URL rules,
repeated-line removal, quality and language scoring, similarity joins, secret
and personal-data scans, packing, vector near-duplicates and benchmark
decontamination."""
