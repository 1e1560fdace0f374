"""Jobs that prepare text corpora for training language models.

Each module holds one operator over DataFrames and the job that applies it to the landed tables:
near-duplicate detection, toxicity scoring, subword encoding, sharding, likelihood scoring, web
archives, benchmark decontamination, token files, licence scans and vector near-duplicates.
"""
