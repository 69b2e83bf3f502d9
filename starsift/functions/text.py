"""Whitespace normalisation, tokenisation and previews of review text."""

# Unicode whitespace plus the four ASCII separators: the 29 code points of ``str.isspace``.
_WHITESPACE_CHARS = r"\p{IsWhite_Space}\x1C-\x1F"

# Matches a run of whitespace. Printable ASCII and a single space before it make up most text and
# need no change, so they are skipped first; this more than halves the cost.
_WHITESPACE_RUN_PATTERN = (
    rf"[^!-~](?!(?<= )[!-~])(?<=[{_WHITESPACE_CHARS}])[{_WHITESPACE_CHARS}]*+"
)


def collapse_whitespace(text: str) -> str:
    """Collapse each run of whitespace into one space and trim; null becomes the empty string."""
    return f"trim(regexp_replace(coalesce(string({text}), ''), r'{_WHITESPACE_RUN_PATTERN}', ' '))"


def is_not_blank(text: str) -> str:
    """Check whether the text contains a non-whitespace character; false for null."""
    return f"({text} IS NOT NULL AND {text} RLIKE r'[^{_WHITESPACE_CHARS}]')"


def words(text: str, min_length: int = 1) -> str:
    """Tokenise the lowercased text into runs of at least ``min_length`` Unicode letters."""
    return rf"regexp_extract_all(lower({text}), r'\p{{L}}{{{min_length},}}', 0)"


def word_bigrams(word_array: str) -> str:
    """Build space-separated bigrams from an array column of words."""
    next_words = f"slice({word_array}, 2, size({word_array}))"
    return f"transform({next_words}, (word, i) -> concat({word_array}[i], ' ', word))"


def preview(text: str, width: int = 200) -> str:
    """Return the first ``width`` code points followed by an ellipsis, even if nothing was truncated."""
    return f"concat(substring({text}, 1, {width:d}), '...')"
