"""Link graph construction and link analysis for wiki pages.

Names are compared exactly as written, duplicate links and self-links are counted, and input lines
with the same title are treated as one page.
"""
