"""Operators that prepare a text corpus for training a language model.

All operators take and return DataFrames and follow these conventions:

- Null text is treated as an empty string, and empty input produces empty output.
- Texts are processed in full. Each task holds a size-bounded batch, or a single text if it exceeds the limit.
- Rows are never merged: duplicate rows and rows with a null id each get their own result.
- Added columns overwrite input columns of the same name; all other columns pass through.
- Text offsets are zero-based, end-exclusive and measured in code points unless bytes are specified.
"""
