from pyspark.sql import functions as F
from ingestkit.functions.replies import recover_json_expr
from ingestkit.operators.replies import first_valid, validated


def test_recover_json(spark):
    # Replies below are made up for the test.
    rows = [('Sure: {"a": 1} Done.', '{"a":1}'), ('{"a": 1} {"b": 2}', None), ("```json\n{\"a\": \"x y\"}\n```", '{"a":"x y"}'),
            ("no braces", None), ("", None), (None, None), ('{"a": [1, 2], "b": {"c": null}}', '{"a":[1,2],"b":{"c":null}}'),
            ('{"a": 1', None), ("{'a': 1}", None)]
    df = spark.createDataFrame(rows, "r string, want string")
    assert [r.j for r in df.select(recover_json_expr(F.col("r")).alias("j")).collect()] == [r[1] for r in rows]


def test_validate_and_first_valid(spark):
    # Replies below are made up for the test.
    rows = [(1, "job", "u1", 1, '{"company": "A", "is_remote": "TRUE", "role_family": "X"}'),
            (2, "job", "u1", 2, '{"company": "B", "is_remote": true, "role_family": "Y"}'),
            (3, "job", "u2", 1, '{"company": null, "is_remote": null}'),
            (4, "job", "u2", 2, '{"company": null, "is_remote": null, "role_family": null}'),
            (5, "job", "u2", 3, '{"company": "C", "is_remote": "yes", "role_family": "Z"}'),
            (6, "product", "s1", 1, '{"canonical_startup_name": "A", "primary_product_name": "P", "pricing_model": 3}')]
    replies = spark.createDataFrame([r + (None,) for r in rows],
                                    "reply_id long, task string, subject_key string, provider_rank int, reply string, error string")
    v = {r.reply_id: (r.valid, r.is_remote) for r in validated(replies).collect()}
    assert v == {1: (True, True), 2: (True, True), 3: (False, False), 4: (True, False), 5: (True, False), 6: (True, None)}
    best = {(r.task, r.subject_key): r.reply_id for r in first_valid(replies).collect()}
    assert best == {("job", "u1"): 1, ("job", "u2"): 4, ("product", "s1"): 6}
