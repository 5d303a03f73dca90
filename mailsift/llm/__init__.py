"""Training-data preparation: filtering, deduplication, decontamination, packing and sharding of text corpora."""
