"""License notice detection using conditional compression.

Blocks of text around a license keyword are compressed with a blank raw zstandard dictionary as a baseline,
then with each template as the dictionary. The bytes saved approximate how much of the template the block
contains, so templates are ranked by savings relative to their size. The top candidates are then diffed
against the block word by word, since licenses that differ by one word compress almost identically.

zstandard skips over short notices surrounded by checksums or other incompressible text. Each template is
therefore also tested on a window of its own length on either side of every keyword, and its best saving is used.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from difflib import SequenceMatcher
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.license_templates import LICENSE_KEYWORD_PATTERN, TEMPLATES
from tallyhouse.llm.workers import apply_text_udf

# These settings disable entropy coding of literals, whose code table would vary by more bytes than a short notice saves.
_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
    "min_match": 5,
    "hash_log": 14,
    "window_log": 20,
}
_MIN_SAVED_SHARE = 0.2
_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
_SPELLINGS = {"licence": "license", "licenced": "licensed"}
# Adding or removing one of these words changes or invalidates the license that a notice grants.
_SIGNIFICANT_WORDS = frozenset(
    """not no never neither nor only except lesser library affero nc nd sa noncommercial noderivatives sharealike
    mit isc apache bsd mozilla gnu gpl lgpl agpl mpl""".split()
)
_NOTICES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "verdict": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "saved_bytes": pa.int32(),
            "matched_words": pa.int32(),
            "missing": pa.list_(pa.string()),
            "added": pa.list_(pa.string()),
        }
    )
)


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    keyword_pattern: str = LICENSE_KEYWORD_PATTERN,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Add a ``notices`` column: an array of ``Notice`` structs ordered by position in the text.

    ``templates`` maps each license to its template texts, all of which must match ``keyword_pattern``. A notice
    needs a word overlap of at least ``min_similarity`` with a template, ignoring case and punctuation.

    Rows are scanned independently without a shuffle, including duplicates and rows with a null id. Null or
    empty text has no notices, and empty input returns no rows. Ties between templates are broken by
    compression savings, then by template order. Texts are never truncated. Other columns are preserved,
    except that an existing ``notices`` column is overwritten.
    """
    if invalid := [
        name
        for name, texts in templates.items()
        if not all(re.search(keyword_pattern, text) for text in texts)
    ]:
        raise ValueError(f"no cue would lead to a wording of {', '.join(invalid)}")
    notices = apply_text_udf(
        documents.sparkSession,
        lambda: LicenseScanner(templates, keyword_pattern, min_similarity),
        from_arrow_type(_NOTICES_TYPE).simpleString(),
    )
    return documents.withColumn("notices", notices)


@dataclass(frozen=True)
class Notice:
    """A license template match, with its character offsets and the words missing from or added to the template.

    The ``verdict`` is ``exact``, ``variant`` if the differences are insignificant, or ``altered`` if they affect
    a version, a negation or the license name. An altered notice does not confirm the license.
    """

    license: str
    verdict: str
    start: int
    end: int
    saved_bytes: int
    matched_words: int
    missing: list[str]
    added: list[str]


class _Template:
    def __init__(self, license: str, text: str):
        self.license = license
        self.words = _normalize_words(_WORD.findall(text))
        self.slack = len(self.words) // 4
        self.reach = len(self.words) + self.slack
        self.size = len(_encode_words(self.words))
        self.compressor = _build_compressor(_encode_words(self.words))

    def compare(self, block: list[str], saved_bytes: int) -> Notice | None:
        """Diff the template against the window around its longest match in ``block``. Offsets are in words."""
        anchor = SequenceMatcher(
            None, self.words, block, autojunk=False
        ).find_longest_match()
        if not anchor.size:
            return None
        offset = max(anchor.b - anchor.a - self.slack, 0)
        window = block[offset : anchor.b - anchor.a + len(self.words) + self.slack]
        matches = SequenceMatcher(
            None, self.words, window, autojunk=False
        ).get_matching_blocks()[:-1]
        alignment = {
            match.a + i: match.b + i for match in matches for i in range(match.size)
        }
        start = min(alignment.values())
        end = max(alignment.values()) + 1
        missing = [word for i, word in enumerate(self.words) if i not in alignment]
        added = [
            window[i] for i in sorted(set(range(start, end)) - set(alignment.values()))
        ]
        if _SIGNIFICANT_WORDS.intersection(missing + added) or any(
            word[0].isdigit() for word in missing
        ):
            verdict = "altered"
        else:
            verdict = "variant" if missing or added else "exact"
        return Notice(
            self.license,
            verdict,
            offset + start,
            offset + end,
            saved_bytes,
            len(alignment),
            missing,
            added,
        )


class LicenseScanner:
    """Detects license notices in batches of texts."""

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]],
        keyword_pattern: str,
        min_similarity: float,
    ):
        self._cues = re.compile(keyword_pattern)
        self._min_similarity = min_similarity
        self._blank = _build_compressor(bytes(16))
        self._templates = [
            _Template(name, text) for name, texts in templates.items() for text in texts
        ]
        self._stride = max((template.reach for template in self._templates), default=1)
        self._longest_word = max(
            (len(word) for template in self._templates for word in template.words),
            default=0,
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        keyword_mask = pc.match_substring_regex(texts, self._cues.pattern).to_pylist()
        results = [
            self._scan(text.as_py()) if has_keyword else []
            for text, has_keyword in zip(texts, keyword_mask)
        ]
        return pa.array(
            [[asdict(notice) for notice in notices] for notices in results],
            _NOTICES_TYPE,
        )

    def _scan(self, text: str) -> list[Notice]:
        """Scan blocks with 50% overlap. Each reports only notices starting in its first half, so none is truncated."""
        spans = [word.span() for word in _WORD.finditer(text)]
        words = _normalize_words([text[start:end] for start, end in spans])
        notices = []
        for offset in range(0, len(words), self._stride):
            block = words[offset : offset + 2 * self._stride]
            for notice in self._notices_in(block):
                if notice.start < self._stride:
                    start, end = offset + notice.start, offset + notice.end
                    words[start:end] = [""] * (end - start)
                    notices.append(
                        replace(notice, start=spans[start][0], end=spans[end - 1][1])
                    )
        return sorted(notices, key=lambda notice: notice.start)

    def _notices_in(self, block: list[str]) -> Iterator[Notice]:
        """Repeatedly yield the best remaining notice, masking its words in ``block`` in place."""
        while self._cues.search(" ".join(block)):
            candidates = (
                template.compare(block, saved)
                for template, saved in self._winners(block)
            )
            matches = [
                notice for notice in candidates if notice and self._is_close(notice)
            ]
            if not matches:
                return
            best = max(
                matches,
                key=lambda notice: notice.matched_words
                - len(notice.missing)
                - len(notice.added),
            )
            block[best.start : best.end] = [""] * (best.end - best.start)
            yield best

    def _winners(self, block: list[str]) -> list[tuple[_Template, int]]:
        """Return templates that save enough on the block or a keyword window, best first, with the bytes saved."""
        text = " ".join(block)
        keyword_positions = {
            text.count(" ", 0, match.start()) for match in self._cues.finditer(text)
        }
        # Mask words longer than any template word: they cannot match, and just one can hide a match in its window.
        masked = [word if len(word) <= self._longest_word else "" for word in block]

        @cache
        def compute_baseline_sizes(radius: int) -> dict[bytes, int]:
            windows = [
                block,
                *(
                    masked[max(pos - radius + 1, 0) : pos + radius]
                    for pos in keyword_positions
                ),
            ]
            return {
                content: len(self._blank.compress(content))
                for content in set(map(_encode_words, windows))
            }

        def compute_saved_bytes(template: _Template) -> int:
            sizes = compute_baseline_sizes(template.reach)
            return max(
                size - len(template.compressor.compress(content))
                for content, size in sizes.items()
            )

        savings = {
            template: compute_saved_bytes(template) for template in self._templates
        }
        ratios = {
            template: saved / template.size for template, saved in savings.items()
        }
        ranking = sorted(ratios, key=ratios.get, reverse=True)
        return [
            (template, savings[template])
            for template in ranking
            if ratios[template] >= _MIN_SAVED_SHARE
        ]

    def _is_close(self, notice: Notice) -> bool:
        total_words = notice.matched_words + max(len(notice.missing), len(notice.added))
        return notice.matched_words / total_words >= self._min_similarity


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        ),
        compression_params=zstandard.ZstdCompressionParameters(**_ZSTD_PARAMS),
    )


def _normalize_words(words: list[str]) -> list[str]:
    return [_SPELLINGS.get(word, word) for word in map(str.lower, words)]


def _encode_words(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode()
