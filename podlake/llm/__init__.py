"""Preparation of text corpora for language-model training, as Spark jobs.

Every operator takes DataFrames and plain parameters; :mod:`podlake.llm.jobs`
applies them to the ``documents`` and ``embeddings`` tables of a folder.
"""
