"""Predict the outcome of work permit applications from wage bucket, occupation and state.

An *application* is an input record with ``status``, ``soc``, ``wage`` and ``state``. A *case* is a labelled
example with ``label``, ``bucket``, ``soc`` and ``state``. A *cell* is an aggregated row for ``n`` identical cases.
"""
