"""Licence detection: a classifier predicts a family for each paragraph, and a template match must confirm it.

The classifier is fitted on a bounded training set. Positive examples are a family's notices, randomly perturbed and
embedded in prose. The unknown class uses hard negatives and a corpus sample. The scan itself reads every paragraph.
"""

import random
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wickline.llm.blocks import to_list_array, to_struct_array, apply_blockwise
from wickline.llm.licence_model import (
    UNKNOWN,
    TrainingExample,
    ParagraphClassifier,
    fit_classifier,
    tokenize_paragraphs,
)
from wickline.llm.licence_texts import (
    FAMILIES,
    GRANT_TEMPLATES,
    MENTION_TEMPLATES,
    NON_LICENCE_PROSE,
    UNKNOWN_LICENCE_NAMES,
    LicenceFamily,
)
from wickline.llm.rows import pack_rows, unpack_rows
from wickline.llm.words import build_byte_mask, flatten

MIN_SIMILARITY = 0.7

_MAX_SAMPLED_LINE_CHARS = 2_000
_WRAPPED_LINE_BYTES = (40, 100)
_SENTENCE_END = build_byte_mask(b".!?")
_FINDING_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "family": pa.string(),
        "probability": pa.float64(),
        "unknown_probability": pa.float64(),
        "similarity": pa.float64(),
        "confirmed": pa.bool_(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_paragraphs": pa.int64(), "findings": pa.list_(_FINDING_TYPE)}
)


def _extract_terms(text: str) -> frozenset:
    """Return the lower-cased word unigrams and bigrams in ``text``."""
    words = re.findall(r"[^\W_]+", text.lower())
    return frozenset([*words, *pairwise(words)])


@dataclass(frozen=True)
class _Template:
    """A known notice: ``required`` holds the licence name's terms, which must all match, and ``terms`` the rest."""

    terms: frozenset
    required: frozenset = frozenset()


def _build_templates(family: LicenceFamily) -> list[_Template]:
    name_terms = {
        name: _extract_terms(re.sub("^(the|an|a) ", "", name)) for name in family.names
    }
    notices = [
        _Template(_extract_terms(grant.format(name)) - required, required)
        for name, required in name_terms.items()
        for grant in GRANT_TEMPLATES
    ]
    return notices + [_Template(_extract_terms(passage)) for passage in family.passages]


def _max_template_similarity(paragraph: str, templates: Sequence[_Template]) -> float:
    """Return the highest fraction of a template's terms found in the paragraph. Required terms must all match."""
    terms = _extract_terms(paragraph)
    return max(
        (
            len(template.terms & terms) / len(template.terms)
            for template in templates
            if template.required <= terms
        ),
        default=0.0,
    )


@dataclass(frozen=True)
class LicenceScanner:
    classifier: ParagraphClassifier
    templates: dict[str, list[_Template]]


def sample_prose(
    documents: DataFrame, rows: int = 1_000, text_column: str = "text"
) -> list[str]:
    """Sample up to ``rows`` training lines by hash from across the corpus, each truncated to 2,000 characters."""
    texts_df = documents.select(
        F.col(text_column).alias("text"), F.xxhash64(text_column).alias("draw")
    )
    sampled_df = texts_df.where(
        F.col("draw") % max(documents.count() // (2 * rows), 1) == 0
    ).where("text != ''")
    line_sql = f"left(lines[int(pmod(xxhash64(draw), size(lines)))], {_MAX_SAMPLED_LINE_CHARS}) AS line"
    lines_df = (
        sampled_df.selectExpr("draw", r"split(text, '\n') AS lines")
        .selectExpr(line_sql)
        .distinct()
    )
    return [
        row.line for row in lines_df.orderBy(F.xxhash64("line")).limit(rows).collect()
    ]


def _fill_templates(
    templates: Sequence[str], names: Sequence[str] | None = None
) -> list[tuple[str, str | None]]:
    """Return ``(text, template)`` for every template and name, or unformatted ``(text, None)`` if ``names`` is None."""
    if names is None:
        return [(text, None) for text in templates]
    return [
        (template.format(name), template) for template in templates for name in names
    ]


def _augment_notice(notice: str, prose: Sequence[str], rng: random.Random) -> str:
    """Randomly drop or replace up to one word in fifteen, and optionally add prose before and after the notice."""
    words = notice.split()
    for _ in range(rng.randint(0, len(words) // 15)):
        words[rng.randrange(len(words))] = rng.choice(
            ["", *rng.choice(prose).split()[:1]]
        )
    prefix, suffix = (
        " ".join(rng.choices(prose, k=rng.choice((0, 0, 1, 3)))) for _ in range(2)
    )
    return " ".join([prefix, *words, suffix]).strip()


def train_scanner(
    prose: Sequence[str] = (),
    families: Mapping[str, LicenceFamily] = FAMILIES,
    examples_per_family: int = 300,
    seed: int = 0,
) -> LicenceScanner:
    """Fit a scanner on ``examples_per_family`` paragraphs per family, plus one negative example per positive one.

    ``prose`` is ordinary text, such as the output of :func:`sample_prose`. Lines that match a template are excluded.
    """
    rng = random.Random(seed)
    templates = {name: _build_templates(family) for name, family in families.items()}
    all_templates = [
        template
        for family_templates in templates.values()
        for template in family_templates
    ]
    prose = [
        line
        for line in prose
        if _max_template_similarity(line, all_templates) < MIN_SIMILARITY
    ]
    prose += NON_LICENCE_PROSE * max(len(prose) // (2 * len(NON_LICENCE_PROSE)), 1)

    phrase_pools = {
        label: [
            _fill_templates(GRANT_TEMPLATES, family.names),
            _fill_templates(family.passages),
        ]
        for label, family in families.items()
    }
    names = [name for family in families.values() for name in family.names]
    phrase_pools[UNKNOWN] = [
        _fill_templates(MENTION_TEMPLATES, names),
        _fill_templates(GRANT_TEMPLATES, UNKNOWN_LICENCE_NAMES),
        _fill_templates(NON_LICENCE_PROSE),
    ]
    phrases = [
        phrase
        for pools in phrase_pools.values()
        for pool in pools
        for phrase, _ in pool
    ]
    vocab_words = sorted({word for phrase in phrases for word in phrase.split()})
    synthetic_names = [
        f"the Stranger{i} License" for i in range(len(UNKNOWN_LICENCE_NAMES))
    ]
    phrase_pools[UNKNOWN] += [
        _fill_templates(prose),
        _fill_templates(vocab_words),
        _fill_templates(names),
        _fill_templates(GRANT_TEMPLATES, synthetic_names),
    ]

    examples = []
    for label in [*families, *[UNKNOWN] * len(families)] * examples_per_family:
        phrase, wording = rng.choice(
            rng.choice([pool for pool in phrase_pools[label] if pool])
        )
        paragraph = _augment_notice(phrase, prose, rng)
        examples.append(TrainingExample(paragraph, label, wording or paragraph))
    return LicenceScanner(fit_classifier(examples, phrases, seed), templates)


def _find_paragraph_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of paragraph boundaries.

    A line ends its paragraph unless it looks hard-wrapped: it has a typical wrap width and ends mid-sentence.
    """
    line_offsets = np.union1d(text_offsets, np.flatnonzero(data == ord("\n")) + 1)
    ends = line_offsets[1:]
    lengths = np.diff(line_offsets)
    last_indices = ends - 2 - (data.take(ends - 2, mode="clip") == ord("\r"))
    min_bytes, max_bytes = _WRAPPED_LINE_BYTES
    is_wrapped = (
        (lengths >= min_bytes)
        & (lengths <= max_bytes)
        & ~_SENTENCE_END[data.take(last_indices, mode="clip")]
    )
    return np.union1d(text_offsets, ends[~is_wrapped])


def _scan_texts(texts: pa.Array, scanner: LicenceScanner) -> pa.Array:
    data, text_offsets = flatten(texts)
    offsets = _find_paragraph_offsets(data, text_offsets)
    tokens = tokenize_paragraphs(data, offsets)
    probabilities = scanner.classifier.probabilities(tokens)
    candidate_indices = np.flatnonzero(probabilities[:, 0] < 0.5)
    findings = []
    for index in candidate_indices:
        (start, end), best_class = (
            offsets[index : index + 2],
            1 + probabilities[index, 1:].argmax(),
        )
        family = scanner.classifier.classes[best_class]
        text_start = text_offsets[text_offsets.searchsorted(start, "right") - 1]
        similarity = _max_template_similarity(
            data[start:end].tobytes().decode(errors="replace"),
            scanner.templates[family],
        )
        span = (start - text_start, end - text_start)
        finding_probabilities = probabilities[index, [best_class, 0]]
        findings.append(
            (
                *span,
                family,
                *finding_probabilities,
                similarity,
                similarity >= MIN_SIMILARITY,
            )
        )
    return to_struct_array(
        n_paragraphs=np.diff(
            np.searchsorted(offsets[:-1][tokens.counts > 0], text_offsets)
        ),
        findings=to_list_array(
            pa.array(findings, _FINDING_TYPE),
            np.searchsorted(offsets[candidate_indices], text_offsets),
        ),
    )


def scan_licences(
    documents: DataFrame, scanner: LicenceScanner, text_column: str = "text"
) -> DataFrame:
    """Add ``n_paragraphs``, ``findings``, the confirmed ``families`` sorted by name, and the most likely ``licence``.

    A finding is a paragraph whose unknown-class probability is below 0.5. It holds ``start`` and ``end`` UTF-8 byte
    offsets, the ``family``, calibrated probabilities, and its ``similarity`` to that family's closest template. It is
    ``confirmed`` if that is at least ``MIN_SIMILARITY``. The scan needs no shuffle and never truncates a text.

    Documents without a confirmed finding, including null and empty texts, get the licence 'unknown'. Ties are broken
    by family name, ascending. Duplicate rows each get a result. Input columns that share a name with an output column
    are overwritten, and empty input gives empty output.
    """
    scanned_df = pack_rows(
        documents,
        scan=apply_blockwise(
            partial(_scan_texts, scanner=scanner),
            from_arrow_type(_SCAN_RESULT_TYPE),
            text_column,
        ),
    )
    confirmed_sql = "filter(scan.findings, one -> one.confirmed)"
    top_finding_sql = f"array_min(transform({confirmed_sql}, one -> struct(-one.probability AS doubt, one.family AS family)))"
    return unpack_rows(
        scanned_df,
        licence=F.expr(f"coalesce({top_finding_sql}.family, '{UNKNOWN}')"),
        families=F.expr(f"sort_array(array_distinct({confirmed_sql}.family))"),
        n_paragraphs=F.col("scan.n_paragraphs"),
        findings=F.col("scan.findings"),
    )
