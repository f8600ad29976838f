"""Text corpus preprocessing for language-model training.

Every operator takes a DataFrame and the names of its input columns, and ignores all others, so
extra columns never collide with internal ones. All operators handle edge cases the same way:

- Ids are integers. Null text is treated as empty, and an empty input returns no rows.
- A result has one row per input row unless its docstring says otherwise. It includes the row's
  ``doc_id`` and a ``text_hash``, which distinguishes rows with null or duplicate ids.
- Rows that match on both are duplicates of one document and get the same result, except that
  mixing rounds each row's copy count independently. When only one duplicate is kept and they
  differ in other columns, the choice is arbitrary.
"""
