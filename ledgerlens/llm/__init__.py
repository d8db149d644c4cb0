"""Preparation of text corpora for language-model training: duplicates, search,
toxicity, licences, fingerprints, tokens and packing, each as a Spark job."""
