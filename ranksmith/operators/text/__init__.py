"""Text operators for term extraction, TF-IDF weighting, search and corpus modelling.

A corpus is a DataFrame with columns ``(doc, text)``. ``doc`` may have any key type, and a document may
span multiple rows, such as one per line. A null ``text`` is treated as an empty document.
"""
