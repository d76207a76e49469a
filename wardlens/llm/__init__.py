"""Text preprocessing for LLM training: cleaning, deduplication, scoring and tokenization.

Operators take a DataFrame with an integer `doc_id` and a string `text`. Null text is treated as
empty, and an empty input produces an empty result. `wardlens.llm.jobs` applies the operators to
stored tables. The rest of the library does not depend on this package.
"""
