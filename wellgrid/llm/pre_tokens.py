"""Executor-side helper that splits texts into pre-tokens exactly as tiktoken does.

tiktoken classifies characters using Unicode 16, while the ``regex`` package uses a later version.
Letters and digits added since then must be treated as symbols, or the surrounding token ids would
differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex

# Code points of the letters and digits added in Unicode 17 and 18.
_NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()
_NEWER_CHAR_CLASS = "[{}]".format(
    "".join(
        "-".join(chr(int(bound, 16)) for bound in span.split("-"))
        for span in _NEWER_CODE_POINTS
    )
)
_PLACEHOLDER_SYMBOL = "\N{REPLACEMENT CHARACTER}"


def split_texts(texts: pa.Array, pattern: str) -> Iterator[list[str]]:
    """Yield the matches of ``pattern`` in each text. ``texts`` must not contain nulls."""
    token_re = regex.compile(pattern)
    newer_char_re = regex.compile(_NEWER_CHAR_CLASS)
    for value, has_newer_chars in zip(
        texts, pc.match_substring_regex(texts, _NEWER_CHAR_CLASS).to_pylist()
    ):
        text = value.as_py()
        if has_newer_chars:
            yield [
                text[slice(*match.span())]
                for match in token_re.finditer(
                    newer_char_re.sub(_PLACEHOLDER_SYMBOL, text)
                )
            ]
        else:
            yield token_re.findall(text)
