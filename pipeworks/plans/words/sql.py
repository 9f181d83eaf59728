"""DuckDB reference queries for the word jobs."""

_WORDS = "(SELECT unnest(string_split(replace(text, chr(10), ' '), ' ')) AS word FROM documents)"

WORD_COUNT_STREAM = f"SELECT word, count(*) AS n FROM {_WORDS} GROUP BY word"

WORD_LENGTH_FOLD = f"""
SELECT word_length, count(*) AS n_words, CAST(coalesce(sum(length(word)), 0) AS BIGINT) AS n_chars,
       max(word) AS last_word
FROM (SELECT word, CAST(length(word) AS INT) AS word_length FROM {_WORDS} WHERE word <> '')
GROUP BY ROLLUP (word_length)
"""
