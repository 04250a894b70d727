"""Scan a corpus for secrets using regex patterns and a trained tagger, without a shuffle."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    length,
    lit,
    substring,
    transform,
)

from fleetmill.llm.credentials.examples import Example, generate_synthetic_examples
from fleetmill.llm.credentials.features import Tokens
from fleetmill.llm.credentials.patterns import find_pattern_matches, prefilter_texts
from fleetmill.llm.credentials.tagger import SecretTagger
from fleetmill.llm.support.chunks import Columns, chunked_column
from fleetmill.llm.support.columns import (
    bounded_sample,
    deterministic_random,
    sanitize_text,
)

TAGGED_KIND = "tagged"
REDACTION_PLACEHOLDER = "[REDACTED]"
# Length of a training passage in characters, which bounds the size of the collected sample.
PASSAGE_LENGTH = 240

_CHUNK_BYTES = 2**19
_RESULT_SCHEMA = "secrets array<struct<kind:string,start:int,end:int>>, redacted string"

Secret = tuple[str, int, int]
Span = tuple[int, int]


def train_on_corpus(
    docs: DataFrame, sample_size: int = 4_000, seed: int = 0
) -> SecretTagger:
    """Train a tagger on an unlabelled corpus by injecting synthetic secrets into up to ``sample_size`` passages.

    If the corpus is empty, the tagger is trained on synthetic strings only.
    """
    passages = docs.select("doc_id", sanitize_text()).select(
        "doc_id", _sample_passage("text", seed)
    )
    sample = bounded_sample(
        passages, sample_size, deterministic_random("doc_id", seed=seed)
    )
    return SecretTagger.fit(
        generate_synthetic_examples(
            [row.passage for row in sample.collect()], sample_size, seed
        )
    )


def train_on_labels(
    labelled_docs: DataFrame, sample_size: int = 4_000, seed: int = 0
) -> SecretTagger:
    """Train a tagger on the passages surrounding up to ``sample_size`` labelled secrets.

    ``labelled_docs`` must have ``text``, ``path`` and ``secrets`` columns, where ``secrets`` is an array of structs
    with ``start`` and ``end`` offsets, as returned by ``scan_secrets``.
    """
    exploded_secrets = labelled_docs.select(
        sanitize_text(), "path", "secrets", explode("secrets").alias("own")
    )
    start = greatest(col("own.start") - PASSAGE_LENGTH // 2, lit(0))
    passage_secrets = F.filter(
        "secrets",
        lambda secret: (secret.end > start)
        & (secret.start < start + 2 * PASSAGE_LENGTH),
    )
    passages = exploded_secrets.select(
        substring("text", start + 1, 2 * PASSAGE_LENGTH).alias("text"),
        transform(
            passage_secrets,
            lambda secret: array(secret.start - start, secret.end - start),
        ).alias("secrets"),
        "path",
    )
    sample = bounded_sample(
        passages, sample_size, deterministic_random("text", seed=seed)
    )
    return SecretTagger.fit([Example(*row) for row in sample.collect()])


def scan_secrets(
    docs: DataFrame, tagger: SecretTagger, path: Column | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``secrets`` found in its full ``text``. ``path`` is an optional file path.

    Each secret has a ``kind`` and zero-based ``start`` and ``end`` code point offsets (end exclusive). The result
    includes every pattern match, plus every tagged span not contained in a match, sorted by start and then by
    pattern order. Null and empty texts have no secrets. Rows are processed independently, so duplicate rows and
    null IDs are preserved.
    """
    return docs.select("doc_id", _scan_column(tagger, path)["secrets"].alias("secrets"))


def redact_secrets(
    docs: DataFrame, tagger: SecretTagger, path: Column | None = None
) -> DataFrame:
    """Replace secrets in ``text`` with a placeholder, merging overlapping spans. Texts without secrets are unchanged.

    For assignments, only the value is redacted. The name and quotes are preserved so that code still parses.
    """
    return docs.withColumn(
        "text", coalesce(_scan_column(tagger, path)["redacted"], "text")
    )


def _sample_passage(text: str, seed: int) -> Column:
    max_offset = greatest(length(text) - PASSAGE_LENGTH, lit(0))
    return substring(
        text,
        (deterministic_random(text, seed=seed) * max_offset).cast("int") + 1,
        PASSAGE_LENGTH,
    ).alias("passage")


def _scan_column(tagger: SecretTagger, path: Column | None) -> Column:
    path = (lit(None) if path is None else path).cast("string").alias("path")
    return chunked_column(
        partial(_scan_chunk, tagger),
        _RESULT_SCHEMA,
        sanitize_text(),
        path,
        chunk_bytes=_CHUNK_BYTES,
    )


def _scan_chunk(tagger: SecretTagger, chunk: pa.RecordBatch) -> Columns:
    texts = chunk["text"].to_pylist()
    secrets: list[list[Secret]] = [[] for _ in texts]
    value_spans: list[list[Span]] = [[] for _ in texts]
    for row in prefilter_texts(chunk["text"]):
        for kind, match in find_pattern_matches(texts[row]):
            secrets[row].append((kind, *match.span()))
            value_spans[row].append(match.span("value"))
    for row, start, end in tagger.secrets(Tokens(texts, chunk["path"].to_pylist())):
        secrets[row].append((TAGGED_KIND, start, end))
        value_spans[row].append((start, end))
    return {
        "secrets": list(map(_sort_and_deduplicate_secrets, secrets)),
        "redacted": list(map(_redact_text, texts, value_spans)),
    }


def _sort_and_deduplicate_secrets(found: list[Secret]) -> list[Secret]:
    """Sort secrets by start offset and drop tagged spans already covered by a pattern match."""
    deduplicated, max_end = [], 0
    for kind, start, end in sorted(found, key=lambda secret: secret[1]):
        if kind != TAGGED_KIND or end > max_end:
            deduplicated.append((kind, start, end))
            max_end = max(max_end, end)
    return deduplicated


def _redact_text(text: str, values: list[Span]) -> str | None:
    parts, max_end = [], 0
    for start, end in sorted(values):
        if start >= max_end:
            parts += [text[max_end:start], REDACTION_PLACEHOLDER]
        max_end = max(max_end, end)
    return "".join([*parts, text[max_end:]]) if values else None
