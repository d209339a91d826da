"""Operations for preparing text corpora that language models are trained on.

Each module holds one operation: a general operator over DataFrames, and the job that applies it
to the ``documents`` (or ``embeddings``) table of a folder.  Nothing outside this package uses it.
"""
