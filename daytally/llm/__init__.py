"""Operators that prepare text and embeddings for training language models.

Text operators read `doc_id` and `text`; vector operators read `vec_id` and `embedding`. Unless documented
otherwise, operators ignore all other columns regardless of name, treat null text as empty, pass null ids
through, produce duplicate results for duplicate rows, and return an empty result for empty input.

Texts are never truncated or split. Each task holds a few megabytes of texts in memory at a time, or a single
text if it exceeds that size.
"""

from daytally.session import ship_package_with_tasks

ship_package_with_tasks(__name__)
