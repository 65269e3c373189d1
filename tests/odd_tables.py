"""Small edge-case tables. All data, including the corrupted text, is synthetic."""

from datetime import UTC, datetime, timedelta
from itertools import cycle
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from linesift.functions.network import MultilayerPerceptron
from linesift.sources.tables import SCHEMAS

START_TIME = datetime(2025, 3, 1, 23, 50, tzinfo=UTC)
LATEST_MODEL_ID = 30

NORMAL_WORDS = ["INFO", "ok", "is", "quiet", "done"]
OTHER_WORDS = [
    "ERROR",
    "disk",
    "full",
    "",
    "disk,",
    "连接失败",
    "🔥",
    "\uff01",
    "x" * 3000,
]

TEXTS = [
    "ERROR disk is full",
    "ERROR disk is full ",
    "disk, is full ",
    "INFO all is quiet",
    "INFO done in 12ms",
    "ERROR ERROR full req=9f3 retry",
    " ERROR  disk   full",
    "",
    "   ",
    "\t",
    " \t ",
    "never seen before",
    "ＥＲＲＯＲ\u3000ｄｉｓｋ",
    "ＩＮＦＯ\u3000ｏｋ",
    'ERROR "open quote',
    '"ERROR"',
    "ERROR C:\\dir\\",
    'ERROR \\" \\\\ ,',
    "#ERROR",
    "\ufeffERROR",
    "message",
    "[ERROR] 连接失败 🔥 \uff01",
    "ERROR\u00a0disk\u2028full\u0085",
    "ERROR \0 full",
    "ERROR " + "x" * 3000,
    "ERROR disk " * 4000,
    "INFO ok",
    "INFO ok ok done",
    "INFO is done",
    None,
]

CORPUS = [
    "数据库连接失败了",
    "数据库连接失败了",
    "研究生命起源",
    "研究生 命起源\t研究生命",
    "ＥＲＲ\u3000５００！the Disk is 满了。",
    "naïve Ελλάδα ошибка ①ｶ￥ 3.14% a1b2 🔥",
    "𠀀𠀁数据𠀁𠀀",
    "甲乙丙，甲乙丙 甲乙 丙",
    "连接甲乙丙失败甲乙丙丁戊",
    "长" * 75 + "数据",
    "数据库" * 700,
    "the a",
    "",
    " \t\u3000",
    None,
]

LEXICON = [
    ("数据库", "n", 30),
    ("数据", "n", 50),
    ("数据", "n", 50),
    ("连接", "v", None),
    ("失败", None, 0),
    ("研究", "v", 90),
    ("研究生", "n", 4),
    ("生命", "n", 60),
    ("生命", "v", -7),
    ("起源", "n", 9),
    ("命", "n", 2),
    ("𠀀𠀁", "n", 3),
    ("长" * 40, "n", 1),
    ("长长", "n", 1),
    ("", "d", 2),
    ("满了。", "n", 5),
    ("库连 ", "n", 5),
    ("Disk", "n", 8),
    ("(数|", "n", 1),
]

STOP_WORDS = [
    "the",
    "the",
    "a",
    "is",
    "",
    " ",
    "了",
    "！",
    "!",
    "ＥＲＲ",
    " Disk\t",
    "as well",
]


def _model(
    model_id: int,
    labels: list[str],
    layers: tuple[int, ...],
    saved_at_offset: timedelta,
):
    """Build a model that flags any line not dominated by normal words, including empty lines."""
    rng = np.random.default_rng(model_id)
    network = MultilayerPerceptron(
        layers, MultilayerPerceptron.random(layers, model_id).weights / 4
    )
    (input_weights, _), *hidden_layers, (output_weights, output_biases) = (
        network.parameters()
    )
    input_weights[0, 0] = 4
    for hidden_weights, hidden_biases in hidden_layers:
        hidden_weights[0, 0], hidden_biases[0] = 6, -3
    output_weights[0, labels.index("spam")], output_biases[labels.index("spam")] = (
        8,
        -3.5,
    )
    vectors = [(model_id, "zero", [0.0] * 200)]
    for word in NORMAL_WORDS + OTHER_WORDS[: model_id // 3]:
        vector = rng.normal(0, 0.032, 200)
        vector[0] = -1 if word in NORMAL_WORDS else 1
        vectors.append((model_id, word, vector.tolist()))
    return (
        model_id,
        101,
        START_TIME + saved_at_offset,
        labels,
        layers,
        network.weights,
    ), vectors


def _build_log_lines() -> list[tuple]:
    rng = Random(1)
    offsets = [
        0,
        0,
        300,
        600.000001,
        599,
        600,
        2400,
        3000,
        87_000,
        90_000,
        260_000,
        -7200,
        None,
    ]
    rows = []
    for index, text in enumerate(TEXTS + rng.choices(TEXTS[:12] + TEXTS[-4:], k=150)):
        offset = rng.choice(offsets)
        logged_at = None if offset is None else START_TIME + timedelta(seconds=offset)
        rows.append((index**5 - 40, rng.choice([1, 1, 1, 2, 2**40]), logged_at, text))
    rows += [
        (-50, 3, START_TIME, None),
        (-51, 4, START_TIME, "INFO ok"),
        (2**62, -5, None, "\ufeffERROR"),
    ]
    rows += rng.choices(rows, k=20) + [rows[0]] * 40
    rng.shuffle(rows)
    return rows


def _build_labeled_lines() -> list[tuple]:
    texts = [text for text in TEXTS if text is not None]
    short_texts = [text for text in texts if len(text) < 100]
    values = [
        f"{'ham' if 'INFO' in text else 'spam'}\t{text}"
        for text in texts + short_texts * 5
    ]
    values += ["ham\tINFO all is quiet"] * 60 + [
        "ham\tERROR disk is full",
        "spam\tINFO ok",
    ] * 2
    values += [
        None,
        "",
        "ham",
        "ham\t",
        "ham\t\t",
        "\t",
        "ham\t\tb",
        "ham\ta\tb",
        "\thi",
    ]
    values += ["Ham\tok", "ham \tok", "ｈａｍ\tok", *["notice\tplanned work"] * 9]
    return [
        (3 * i, job_id, v)
        for (i, v), job_id in zip(enumerate(values), cycle([101] * 8 + [999]))
    ]


def _build_alerts() -> list[tuple]:
    one_hour_later = START_TIME + timedelta(hours=1)
    message = "[ERROR, disk, is, full]"
    return [
        *[(1, message, START_TIME, 0)] * 2,
        (1, message, START_TIME, 5),
        (1, message, one_hour_later, 1),
        (1, message, one_hour_later, -2),
        (1, message, one_hour_later + timedelta(days=1), None),
        *[(2, message, START_TIME, 0)] * 99,
        (1, "[INFO, ok]", START_TIME, 2),
        (3, "[]", START_TIME, None),
        *[
            (77, text, one_hour_later, 0)
            for text in ["", "[", "]", "[ ]", "bare ", "[message]"]
        ],
        *[
            (77, text, one_hour_later, 0)
            for text in ['[a, "b"\\]', "[two\nlines\r\n\r]", "[[x]]"]
        ],
    ]


_MODELS = [
    _model(LATEST_MODEL_ID, ["spam", "ham"], (200, 4, 3, 2), timedelta(seconds=600)),
    _model(10, ["ham", "spam"], (200, 3, 2), timedelta(days=1, microseconds=1999)),
    _model(20, ["ham", "spam"], (200, 5, 4, 3, 2), timedelta(seconds=600)),
]

ROWS_BY_TABLE = {
    "log_lines": _build_log_lines(),
    "labeled_lines": _build_labeled_lines(),
    "corpus_lines": list(enumerate(CORPUS)),
    "stop_words": [(word,) for word in STOP_WORDS],
    "lexicon": LEXICON,
    "saved_models": [model_row for model_row, _ in _MODELS],
    "word_vectors": [vector for _, vectors in _MODELS for vector in vectors],
    "alerts": _build_alerts(),
    "output_manifests": [
        (2, "old/test2.csv"),
        (2, "old/test2.csv"),
        (77, "old/test1741.csv"),
    ],
    "train_jobs": [
        (101, 'a "b" 数据 ' * 5000, "2 "),
        (102, "", None),
        (2**62, None, ""),
    ],
    "model_metrics": [
        (101, 0.9, "0"),
        (101, 0.9, "0"),
        (101, None, "0"),
        (555, None, "0"),
    ],
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ARROW_TYPES |= {
    f"array<{name}>": pa.list_(dtype) for name, dtype in _ARROW_TYPES.items()
}


def write(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write one Parquet file per table and return the output directory."""
    for table, schema in SCHEMAS.items():
        fields = [field.split() for field in schema.split(", ")]
        columns = {
            name: pa.array(
                [row[index] for row in rows_by_table[table]], _ARROW_TYPES[dtype]
            )
            for index, (name, dtype) in enumerate(fields)
        }
        pq.write_table(pa.table(columns), output_dir / f"{table}.parquet")
    return str(output_dir)
