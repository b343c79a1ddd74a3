"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with a bigint `doc_id` and a string `text`, and reads
each text in full. The rest of the library does not depend on this package.
"""
