from collections import defaultdict
from itertools import product
from random import Random

import pytest
import regex

from linesift.functions.text import FULL_WIDTH, HALF_WIDTH
from linesift.operators.templates import mine_templates
from linesift.plans.monitoring import mine_line_templates
from linesift.session import create_small_df
from tests import brute_force
from tests.helpers import collect_ordered

# Synthetic log templates. The first three share a layout and differ only in their tokens.
TEMPLATES = [
    "ERROR user * was locked out of *",
    "WARN volume * is nearly full on *",
    "FATAL * lost its lease to node *",
    "[ERROR] * timed out after * (attempt * giving up",
]


def test_recovers_templates_from_synthetic_lines(spark):
    rng = Random(7)

    def generate_line(template: str) -> str:
        words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(2)]
        values = (
            [words[0], f"{rng.randrange(99)}ms", "3),"] if "[" in template else words
        )
        return template.replace("*", "{}").format(*values)

    expected = rng.choices(TEMPLATES, weights=[10, 3, 1, 2], k=200)
    rows = [
        (line_id, 1, generate_line(template))
        for line_id, template in enumerate(expected)
    ]
    lines_df = create_small_df(
        spark, rows + rows[:9], "line_id bigint, job_id bigint, value string"
    )
    assert collect_ordered(mine_templates(lines_df), "template") == expected


def collect_templates(spark, values: list[str]) -> list[str]:
    rows = [(line_id, 1, value) for line_id, value in enumerate(values)]
    lines_df = create_small_df(
        spark, rows, "line_id bigint, job_id bigint, value string"
    )
    return collect_ordered(mine_templates(lines_df), "template")


def test_mines_templates_from_unsegmented_han_text(spark):
    # These log formats are also synthetic.
    templates_by_format = {
        "ERROR 用户{}登录失败，重试{}次": "ERROR 用户 * 登录失败 , 重试 * 次",
        "ＥＲＲＯＲ 节点{}磁盘已满,剩余{}块": "ERROR 节点 * 磁盘已满 , 剩余 * 块",
    }
    values = [
        fmt.format(name, len(name))
        for fmt in templates_by_format
        for name in ("al", "bea", "cleo")
    ]
    assert collect_templates(spark, values) == [
        template for template in templates_by_format.values() for _ in "abc"
    ]


def test_splits_groups_until_convergence(spark):
    paths = ["".join(branches) for branches in product("lr", repeat=4)]
    templates = [f"{path[:1]} {path[:2]} {path[:3]} {path} * * * *" for path in paths]
    values = [
        template.replace("*", name + path)
        for template, path in zip(templates, paths)
        for name in "xyz"
    ]
    assert collect_templates(spark, values) == [
        template for template in templates for _ in "xyz"
    ]


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_template_and_parameters_reconstruct_each_flagged_line(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    flagged_lines = brute_force.LatestModel(data_dir).flagged(data_dir)
    texts_by_template = defaultdict(set)
    mined_rows = mine_line_templates(spark, data_dir).collect()
    assert sorted(row.line_id for row in mined_rows) == sorted(flagged_lines)
    for row in mined_rows:
        parameters = iter(row.parameters)
        reconstructed = [
            next(parameters) if token == "*" else token
            for token in row.template.split(" ")
        ]
        normalized = flagged_lines[row.line_id].translate(
            str.maketrans(FULL_WIDTH, HALF_WIDTH)
        )
        segmented = regex.sub(
            r"\p{Han}+|(?<=\p{Han})\p{P}|\p{P}(?=\p{Han})", r" \g<0> ", normalized
        )
        assert " ".join(reconstructed) == " ".join(filter(None, segmented.split(" ")))
        texts_by_template[row.template].add(flagged_lines[row.line_id])
    assert (
        tables != "medium_dir"
        or len(texts_by_template) < len(set(flagged_lines.values())) / 5
    )
