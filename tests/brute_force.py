"""Brute-force reference implementations of the library's logic in plain Python."""

from hashlib import md5
from itertools import pairwise
from math import log

import numpy as np
import regex

from tests.helpers import table_rows


def tokens(text: str | None) -> list[str]:
    if text is None:
        return []
    parts = text.split(" ")
    while text and parts and parts[-1] == "":
        parts.pop()
    return parts


def bucket(line_id: int, num_buckets: int = 100) -> int:
    return int(md5(f"1234:{line_id}".encode()).hexdigest()[:8], 16) % num_buckets


def labeled(data_dir: str, labels=("ham", "spam")) -> dict[int, tuple[str, str]]:
    """Map each well-formed line's ID to its label and text, filtered by ``labels`` unless None."""
    lines = {}
    for row in table_rows(data_dir, "labeled_lines"):
        fields = (row["value"] or "").rstrip("\t").split("\t")
        if len(fields) >= 2 and (labels is None or fields[0] in labels):
            lines[row["line_id"]] = (fields[0], fields[1])
    return lines


def held_out(data_dir: str, labels=("ham", "spam")) -> dict[int, tuple[str, str]]:
    return {
        line_id: line
        for line_id, line in labeled(data_dir, labels).items()
        if bucket(line_id) >= 90
    }


def log_lines(data_dir: str) -> dict[int, dict]:
    rows = table_rows(data_dir, "log_lines")
    return {row["line_id"]: row for row in rows if row["value"] is not None}


class LatestModel:
    def __init__(self, data_dir: str):
        model_row = max(
            table_rows(data_dir, "saved_models"), key=lambda row: row["model_id"]
        )
        self.labels = model_row["labels"]
        self.vectors = {
            row["word"]: np.array(row["vector"])
            for row in table_rows(data_dir, "word_vectors")
            if row["model_id"] == model_row["model_id"]
        }
        weights, self.layers = model_row["weights"], []
        for m, n in pairwise(model_row["layers"]):
            matrix = weights[: m * n]
            biases = weights[m * n : m * n + n]
            self.layers.append((np.reshape(matrix, (m, n)), np.array(biases)))
            weights = weights[m * n + n :]

    def embed(self, text: str) -> np.ndarray:
        token_vectors = [
            self.vectors[token] for token in tokens(text) if token in self.vectors
        ]
        return (
            sum(token_vectors) / len(tokens(text)) if token_vectors else np.zeros(200)
        )

    def activations(self, features: np.ndarray) -> list[np.ndarray]:
        layer_outputs = [features]
        for matrix, biases in self.layers[:-1]:
            layer_outputs.append(
                1 / (1 + np.exp(-(layer_outputs[-1] @ matrix + biases)))
            )
        exp_logits = np.exp(layer_outputs[-1] @ self.layers[-1][0] + self.layers[-1][1])
        return [*layer_outputs, exp_logits / exp_logits.sum()]

    def score(self, text: str) -> float:
        return self.activations(self.embed(text))[-1][self.labels.index("spam")]

    def flagged(self, data_dir: str) -> dict[int, str]:
        text_by_id = {
            line_id: row["value"] for line_id, row in log_lines(data_dir).items()
        }
        return {
            line_id: text
            for line_id, text in text_by_id.items()
            if self.score(text) > 0.5
        }


def find_han_runs(text: str | None) -> list[str]:
    return regex.findall(r"\p{Script=Han}+", text or "")


def to_halfwidth(text: str) -> str:
    return text.translate(
        {0x3000: 0x20} | {code + 65248: code for code in range(0x21, 0x7F)}
    )


def segment_longest_match(run: str, lexicon) -> list[str]:
    segments = []
    while run:
        segments.append(
            max([run[0], *(word for word in lexicon if run.startswith(word))], key=len)
        )
        run = run[len(segments[-1]) :]
    return segments


def words(text: str, lexicon) -> list[str]:
    matches = regex.findall(
        r"(\p{Han}+)|(\p{Latin}+|[0-9]+|[^ \t\r\n])", to_halfwidth(text)
    )
    return [
        word
        for han_run, non_han in matches
        for word in segment_longest_match(han_run, lexicon) or [non_han]
    ]


def read_lexicon_frequencies(data_dir: str) -> dict[str, int]:
    frequencies = {}
    for row in table_rows(data_dir, "lexicon"):
        frequencies[row["word"]] = frequencies.get(row["word"], 0) + max(
            row["frequency"] or 0, 0
        )
    return frequencies


class CheapestCut:
    def __init__(self, frequencies: dict[str, int]):
        self.frequencies = frequencies
        self.total = sum(frequencies.values())
        self.longest = max(map(len, frequencies), default=1)

    def cost(self, segment: str) -> int:
        return round(
            1000 * log((self.total + 1) / (self.frequencies.get(segment, 0) + 1))
        )

    def __call__(self, run: str) -> list[str]:
        """Segment ``run`` by tracking the minimum (cost, negated segment lengths) per suffix."""
        best = {len(run): (0, ())}
        for start in reversed(range(len(run))):
            best[start] = min(
                (self.cost(run[start:end]) + best[end][0], (start - end, best[end][1]))
                for end in range(
                    start + 1, min(start + max(self.longest, 1), len(run)) + 1
                )
                if end == start + 1 or run[start:end] in self.frequencies
            )
        segments, path = [], best[0][1]
        while path:
            segments.append(run[: -path[0]])
            run, path = run[-path[0] :], path[1]
        return segments
