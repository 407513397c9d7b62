"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text``; some also
read ``lang``, ``source`` and ``n_chars``. Other columns never affect results, regardless of their names:
reports omit them, and operators that return documents pass them through unchanged.

Words, lines, shingles and texts are compared by 64-bit hashes, so "exact" matches are subject to hash collisions.
"""
