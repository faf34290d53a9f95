"""Preparing text corpora for language-model training: deduplication, filtering,
sanitising, mixing and token output, as Spark jobs over tables of documents."""
