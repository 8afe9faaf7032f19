"""Prepare text corpora for language-model training: extract, filter, dedup, mix and encode.

Operators take and return DataFrames, and share these conventions:

- A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
  carriage return.
- Null text is treated as an empty string, and an empty input produces an empty DataFrame.
- Ids are integers. They should be unique, but each operator documents how it handles null and
  duplicate ids.
- An output column overwrites an input column of the same name. No other name is reserved.
"""
