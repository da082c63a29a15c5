from random import Random

from shelfwork.functions.text import WHITESPACE, tokens
from shelfwork.ingest.lines import parse_lines
from tests.support import make_df, collect_sorted_rows


def test_tokens_splits_exactly_on_latin_1_whitespace(spark):
    rng = Random(0)
    lines = ["", *(f"a{chr(code)}b" for code in range(256))]
    lines += ["".join(rng.choices(WHITESPACE + "ab-^]é", k=20)) for _ in range(50)]
    tokens_df = make_df(spark, "n int, line string", list(enumerate(lines))).select(
        "n", tokens("line").alias("words")
    )
    assert collect_sorted_rows(tokens_df) == [
        (n, line.split()) for n, line in enumerate(lines)
    ]


def test_category_path_has_leaf_id_only_if_all_ids_fit_int32(spark):
    expected_leaf_ids = {
        "|Books[1]|Rivers[3]": 3,
        "|Books[2147483647]|Rivers[3]": 3,
        "|Books[00000000001]|Rivers[3]": 3,
        "|Books [9999999999][1]|Rivers[3]": 3,
        "|Books[2147483648]|Rivers[3]": None,
        "|Books[1]|Rivers[2147483648]": None,
        "|Books|[3]": None,
    }
    parsed_df = parse_lines(
        make_df(spark, "line string", [(line,) for line in expected_leaf_ids])
    )
    assert dict(collect_sorted_rows(parsed_df, "line", "leaf_id")) == expected_leaf_ids


def test_parsing_runs_in_single_codegen_stage(spark, capsys):
    parse_lines(spark.range(1).selectExpr("string(id) AS line")).explain()
    projections = [
        plan_line
        for plan_line in capsys.readouterr().out.split("\n")
        if "Project [" in plan_line
    ]
    assert projections and all("*(1) Project" in plan_line for plan_line in projections)
