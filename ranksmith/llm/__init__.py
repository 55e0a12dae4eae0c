"""Corpus preparation for language model training. Nothing else in the library depends on this package.

``warc``                read and write web archives
``url_filter``          allow or block pages using rules and trust propagation over links
``html_extraction``     extract a page's main text from the blocks parsed by ``html_outline``
``quality_rules``       apply heuristic thresholds to simple text metrics
``quality_classifier``  score quality with a trained classifier
``line_dedup``          remove duplicate line sequences, keeping the first occurrence
``near_dedup``          cluster near-duplicate documents
``decontamination``     detect documents that contain benchmark items
``packing``             pack ``tokens`` into training sequences
``sharding``            build balanced shards that co-locate linked documents
``queries``             run each operator on a directory of Parquet tables

Documents are rows with ``doc_id`` and ``text``, and pages are rows with ``page_id``, ``url`` and ``html``.
"""
