"""Operations for preparing text corpora: tokenising, deduplication, filtering, mixing.

Each module holds one operation over DataFrames; ``queries`` applies them to a folder of
tables. Nothing else in pitwall depends on this subpackage.
"""
