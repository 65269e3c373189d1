"""Small test corpora. All text in this module is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesift.session import create_small_df

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "id variant document score kept keep lines position start stop size item words anchor node"
    " number offset sequence_id pool part chat spans similarity rejected verdict turns n tokens"
).split()

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "\n"),
    (
        904,
        "a\x00b \x01 é\N{COMBINING ACUTE ACCENT} \N{NO-BREAK SPACE} 磁盘已满 😀 <|endoftext|>",
    ),
    (905, "a row that was delivered twice, with all of its words"),
    (905, "a row that was delivered twice, with all of its words"),
    (906, "one of two texts that share their id"),
    (906, "another text"),
    (None, "a text that has lost its id somewhere"),
    (None, None),
    (-(2**63), "the least id"),
    (2**63 - 1, "the greatest id"),
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri po an el"
) -> str:
    rng = random.Random(seed)
    syllable_choices = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_choices, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark, rows) -> DataFrame:
    """Create a multi-partition DataFrame of ``(doc_id, text)`` rows plus conflicting columns."""
    return add_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, text string")
    )


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_python_execution_plans(spark, action) -> list[str]:
    """Run ``action`` and return the physical plans of its queries that use Python workers."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def get_recent_executions() -> list:
        listener_bus.waitUntilEmpty()
        executions = status_store.executionsList(
            max(0, status_store.executionsCount() - 100), 100
        )
        return [executions.apply(index) for index in range(executions.size())]

    last_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    action()
    plans = [
        execution.physicalPlanDescription()
        for execution in get_recent_executions()
        if execution.executionId() > last_id
    ]
    assert plans
    python_operators = ("EvalPython", "InPandas", "InArrow")
    return [
        plan for plan in plans if any(operator in plan for operator in python_operators)
    ]
