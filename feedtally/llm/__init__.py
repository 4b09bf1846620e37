"""Prepare text corpora for language-model training.

Documents are DataFrames with `doc_id` and `text`, and for some operators `lang` and `source`.
Unless its docstring says otherwise, every operator follows these rules:

* It returns each input row exactly once, with its result columns added. An input column with the
  same name as a result column is overwritten; all other columns pass through unchanged.
* Null text is treated as empty. Text is never truncated, regardless of length.
* A null `doc_id` sorts last. Rows with a duplicate id are distinguished by their text, and rows
  with the same id and text get the same result.
* A null `lang` or `source` forms its own group.
* Empty input produces an empty result with the usual schema.
"""
