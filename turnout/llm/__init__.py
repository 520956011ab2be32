"""Text corpus preprocessing for language model training.

Operators take DataFrames of documents (``doc_id``, ``text``) or pages (``page_id``, ``url``, ``html``).
Unless its docstring says otherwise, every operator follows these conventions:

- Null text is treated as an empty string. Text is never truncated.
- Empty input produces an empty result with the usual schema.
- Extra columns are ignored. If they are passed through, an added column overwrites one with the same name.
- Row-wise operators return one output row per input row, regardless of its id.
- Cross-document operators identify documents by id and deduplicate them as ``corpus.deduplicate_by_id`` does.

Nothing else in the library depends on this package.
"""
