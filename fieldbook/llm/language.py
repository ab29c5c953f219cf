"""Language identification in two steps: family first, then the language within it.

Features are hashed three-byte sequences of the whole lower-cased text, with
digits and ASCII punctuation read as spaces. One linear support vector machine
per family (one for a pair of families) picks the family; within it, one machine
for each pair of languages votes, so closely related languages are told apart by
machines that saw nothing else. The machines are trained on a bounded sample of
labelled texts, the same number per language; every text is classified in full.

Defined results: a text that is null or has no letter is ``und`` with score 0,
and so is every text when no labelled rows exist. Labels, sources and ids are
never inputs of a prediction, so equal texts get equal answers. Labels outside
``FAMILIES`` form a family of their own. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
FEATURES_BITS = 11

#: Language codes (ISO 639-1) by family.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "semitic": "am ar he mt",
    "iranian": "fa ku ps tg",
    "indic": "bn gu hi mr ne pa si ur",
    "dravidian": "kn ml ta te",
    "austronesian": "id jv ms tl",
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

#: Bytes as they count: ASCII letters and all parts of other characters stay, the rest is a space.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def text_features(text: str) -> np.ndarray:
    """Square roots of hashed three-byte counts, scaled to length 1."""
    data = np.frombuffer(f"  {text.lower()} ".encode("utf-8", "replace").translate(_LETTERS), np.uint8).astype(np.uint32)
    codes = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    codes = codes[codes != 0x202020] * np.uint32(2654435761) >> np.uint32(32 - FEATURES_BITS)
    counts = np.sqrt(np.bincount(codes, minlength=1 << FEATURES_BITS))
    return (counts / max(np.linalg.norm(counts), 1e-9)).astype(np.float32)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def separate(features: np.ndarray, positive: np.ndarray, rounds: int = 400, penalty: float = 1e-4) -> np.ndarray:
    """Weights (the last is the bias) of a linear support vector machine with squared hinge loss.

    Accelerated gradient descent; feature vectors have length 1, which fixes the step.
    """
    signs = np.where(positive, 1.0, -1.0).astype(np.float32)
    balance = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    weights = ahead = np.zeros(features.shape[1], np.float32)
    for step in range(rounds):
        lacking = np.maximum(0, 1 - signs * (features @ ahead))
        slope = penalty * ahead - 2 * (lacking * signs * balance) @ features
        last, weights = weights, ahead - slope / 4
        ahead = weights + step / (step + 3) * (weights - last)
    return weights


class LanguageModel:
    """Families, the languages of each, and the machines that choose among them."""

    def __init__(self, features: np.ndarray, labels: np.ndarray) -> None:
        self.families: dict[str, list[str]] = {}
        for language in sorted(set(labels)):
            self.families.setdefault(_FAMILY.get(language.lower(), language), []).append(language)
        features = np.hstack([features, np.ones((len(features), 1), np.float32)])
        names = list(self.families)
        weights = [
            separate(features, np.isin(labels, self.families[name])) for name in (names if len(names) > 2 else names[1:])
        ]
        self.n_family_machines = len(weights)
        self.pair_machines: dict[tuple[str, str], int] = {}
        for members in self.families.values():
            for pair in combinations(members, 2):
                rows = np.isin(labels, pair)
                self.pair_machines[pair] = len(weights)
                weights.append(separate(features[rows], labels[rows] == pair[0]))
        self.weights = np.array(weights, np.float32).reshape(len(weights), features.shape[1])

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, score); the score is the weakest of the decisions on the way, as a probability."""
        if not self.families or not has_letter(text):
            return UNDETERMINED, 0.0
        margins = self.weights[:, :-1] @ text_features(text) + self.weights[:, -1]
        sure = 1 / (1 + np.exp(-4 * np.clip(margins, -50, 50)))
        names, chances = list(self.families), [1.0]
        if len(names) > 1:
            chances = list(sure[: self.n_family_machines])
            chances = [1 - chances[0], chances[0]] if len(names) == 2 else chances
        best = int(np.argmax(chances))
        family, score = names[best], float(chances[best])
        members = self.families[family]
        votes = {name: [] for name in members}
        for a, b in combinations(members, 2):
            for_a = float(sure[self.pair_machines[a, b]])
            votes[a].append(for_a)
            votes[b].append(1 - for_a)
        winner = max(members, key=lambda name: (sum(v > 0.5 for v in votes[name]), sum(votes[name])))
        return winner, min([score, *votes[winner]])


def train(labelled: DataFrame, most_rows: int = 2400) -> LanguageModel:
    """Fit on about ``most_rows`` labelled texts, as many of each language, picked by a hash of the text.

    ``labelled`` holds text and lang; rows without a letter or a label are left
    out, and copies of a text count once. The driver receives these rows' features, 8 KB each, and nothing else.
    """
    rows = labelled.where("lang is not null and text is not null").select("text", "lang")
    counts = dict(rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"))).collect())
    share = F.lit(0.0)
    for language, n in counts.items():
        share = F.when(F.col("lang") == language, F.lit(most_rows / len(counts) / n)).otherwise(share)
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003 < share).distinct()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, labels = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for at in range(0, len(texts), 500):
                found = [(text_features(t), x) for t, x in zip(texts[at : at + 500], labels[at : at + 500]) if has_letter(t)]
                flat = pa.array(np.concatenate([np.zeros(0, np.float32), *(f for f, _ in found)]))
                starts = pa.array(np.arange(len(found) + 1, dtype=np.int32) << FEATURES_BITS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x for _, x in found], pa.string()), pa.ListArray.from_arrays(starts, flat)], ["lang", "features"]
                )

    table = sample.mapInArrow(extract, "lang string, features array<float>").toArrow()
    features = table.column("features").combine_chunks().flatten().to_numpy().reshape(-1, 1 << FEATURES_BITS)
    return LanguageModel(features, np.array(table.column("lang").to_pylist(), str))


def identify(documents: DataFrame, model: LanguageModel, names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """All rows and columns, with language and score added under the given names; whole texts are read.

    Columns that already have these names are replaced.
    """
    documents = documents.drop(*names)
    schema = documents.withColumns({names[0]: F.lit(""), names[1]: F.lit(0.0)}).schema
    place = documents.columns.index("text")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(place)]
            added = [pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, *names])

    return documents.mapInArrow(label, schema)


def is_held_out() -> Column:
    """A quarter of the rows, by a checksum of doc_id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, with the rows marked that the model never saw."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    model = train(documents.where(~is_held_out()))
    rows = documents.select("doc_id", is_held_out().alias("held_out"), "text")
    return identify(rows, model).drop("text")
