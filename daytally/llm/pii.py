"""PII detection and redaction using regex patterns and a skip-chain conditional random field (CRF).

The patterns (see `pii_patterns`) detect `email`, `ip`, `card` and `phone` spans, which always take precedence.
The CRF adds the kinds that require context: a `name`, a `contact` number in a local format, or an `account`
number. Its skip edges propagate the label from "Dr. Okafor" to a standalone "Okafor" much later in the text.

The model is small and is broadcast, so tagging needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.llm.arrays import find_run_offsets
from daytally.llm.columns import select_texts
from daytally.llm.pii_examples import generate_weakly_labelled_examples
from daytally.llm.pii_features import TokenizedTexts
from daytally.llm.pii_patterns import PATTERN_KINDS, Span
from daytally.llm.skip_chain import SkipChainCrf
from daytally.llm.tasks import bounded_sample, apply_text_udf

TAGGED_KINDS = ("name", "contact", "account")

# Label 0 is for non-PII tokens. Pattern matches are labelled too, as evidence for other mentions of the value.
_LABEL_BY_KIND = {
    "name": 1,
    "contact": 2,
    "email": 2,
    "ip": 2,
    "phone": 2,
    "account": 3,
    "card": 3,
}
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_EXAMPLES_PER_UPDATE = 25


@dataclass(frozen=True)
class PiiTagger:
    """A trained PII tagger. A token is tagged if its PII probability is at least `confidence`."""

    crf: SkipChainCrf
    confidence: float = 0.85

    @classmethod
    def fit(cls, examples: Iterable[tuple[str, Sequence[Span]]]) -> PiiTagger:
        """Train on texts annotated with `TAGGED_KINDS` spans. Pattern matches are added to the annotations."""
        batches = []
        for batch in batched(examples, _EXAMPLES_PER_UPDATE):
            tokens = TokenizedTexts(pa.array([text for text, _ in batch]))
            spans = [
                [*annotations, *matches]
                for (_, annotations), matches in zip(batch, tokens.pattern_spans)
            ]
            batches.append((tokens.graph(), tokens.marks(spans, _LABEL_BY_KIND)))
        return cls(SkipChainCrf.fit(batches, len(TAGGED_KINDS) + 1))

    def spans(self, text: Column | str = "text") -> Column:
        """Return an array column of PII spans (`kind`, `start`, `end`), ordered by kind and then start.

        Offsets are in code points, and a null text yields an empty array. Pattern matches come first and may
        overlap across kinds. CRF spans never overlap any other span.
        """
        result_type = "array<struct<kind: string, start: bigint, end: bigint>>"
        return apply_text_udf(
            lambda texts: pa.array(self.find(texts), _SPANS_TYPE), result_type, text
        )

    def redacted(self, text: Column | str = "text") -> Column:
        """Replace each PII span with a placeholder for its kind, such as `[EMAIL]`. A null text stays null.

        Overlapping spans are merged and take the kind of the span that starts first.
        """
        return F.when(F.isnotnull(text), apply_text_udf(self._redact, "string", text))

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return the PII spans of each text. `texts` must not contain nulls."""
        tokens = TokenizedTexts(texts)
        marginals = self.crf.marginals(tokens.graph())
        is_unmatched = (
            tokens.marks(tokens.pattern_spans, dict.fromkeys(PATTERN_KINDS, 1)) == 0
        )
        is_tagged = is_unmatched & (marginals[0] <= 1 - self.confidence)
        labels = np.zeros(len(is_tagged), np.uint8)
        labels[is_tagged] = marginals[1:, is_tagged].argmax(0) + 1

        spans = [list(matches) for matches in tokens.pattern_spans]
        run_offsets = find_run_offsets(labels, tokens.text_of)
        for label, kind in enumerate(TAGGED_KINDS, start=1):
            for run_idx in np.flatnonzero(labels[run_offsets[:-1]] == label):
                first = run_offsets[run_idx]
                last = run_offsets[run_idx + 1] - 1
                spans[tokens.text_of[first]].append(
                    Span(kind, int(tokens.starts[first]), int(tokens.ends[last]))
                )
        return spans

    def _redact(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_replace_spans, texts.to_pylist(), self.find(texts)), pa.string()
        )


def train_pii_tagger(
    documents: DataFrame, max_texts: int = 300, max_text_bytes: int = 3_000
) -> PiiTagger:
    """Train a tagger with weak supervision (see `pii_examples`). `documents` may be empty.

    Samples at most `max_texts` rows from the corpus, then drops texts longer than `max_text_bytes`.
    """
    sample = bounded_sample(select_texts(documents), "doc_id", max_texts).filter(
        F.octet_length("text") <= max_text_bytes
    )
    return PiiTagger.fit(
        generate_weakly_labelled_examples(sorted(row.text for row in sample.collect()))
    )


def _replace_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
