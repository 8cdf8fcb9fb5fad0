from __future__ import annotations

from pyspark.sql import functions as F

from fleetmart.llm.token_totals import TokenTotals, changed_documents, count_tokens, possible_matches, signed_changes


def test_totals_follow_inserts_deletes_and_revisions(spark, word_tokenizer, tmp_path):
    def counted(rows, version="v1"):
        return count_tokens(spark.createDataFrame(rows, "text string, source string, lang string, tokens int"),
                            word_tokenizer, version)

    def now():
        return {tuple(r)[:3]: tuple(r)[3:] for r in totals.read().collect()}

    totals = TokenTotals(spark, str(tmp_path / "totals"))
    assert now() == {}
    first = [("one two", "a", "en", 9), (None, "a", "en", 9), ("one", None, None, 9), ("one", "b", "en", 9)]
    assert totals.commit("1", signed_changes(counted(first)))
    assert not totals.commit("1", signed_changes(counted(first)))
    loaded = {("a", "en", "v1"): (2, 2), (None, None, "v1"): (1, 1), ("b", "en", "v1"): (1, 1)}
    assert now() == loaded
    # A batch whose writer stopped before the commit does not count.
    half = signed_changes(counted(first)).selectExpr("*", "'2' batch", "'x' attempt")
    half.write.mode("append").parquet(str(tmp_path / "totals/changes"))
    assert now() == loaded
    revised = signed_changes(counted([("one two two", "a", "en", 0)], "v2"), counted(first[:1]))
    assert totals.commit("2", revised)
    assert totals.commit("3", signed_changes(None, counted(first[3:])))
    # Two writers that committed the same batch at once count once.
    spark.createDataFrame([("3", "zz")], "batch string, attempt string").write.mode("append").parquet(
        str(tmp_path / "totals/commits"))
    assert TokenTotals(spark, str(tmp_path / "totals")).read().count() == 3
    assert now() == {("a", "en", "v1"): (1, 0), ("a", "en", "v2"): (1, 3), (None, None, "v1"): (1, 1)}


def test_only_changed_documents_are_counted_again(spark):
    columns = "doc_id long, text string, source string, lang string"
    same = [(1, "same", "a", "en"), (None, None, None, None), (5, "twice", "a", "en")]
    before = spark.createDataFrame(same + [(2, "old", "a", "en"), (3, "gone", "a", "en"), (6, "x", None, "en")], columns)
    after = spark.createDataFrame(same + [(2, "new", "a", "en"), (4, "", "b", None), (6, "x", "en", None)], columns)
    added, removed = (sorted(map(str, (tuple(r) for r in rows.collect()))) for rows in changed_documents(before, after))
    assert added == ["('', 'b', None)", "('new', 'a', 'en')", "('x', 'en', None)"]
    assert removed == ["('gone', 'a', 'en')", "('old', 'a', 'en')", "('x', None, 'en')"]
    # One of two copies goes: both versions of it are counted, which leaves one less.
    added, removed = changed_documents(after.union(after.where("doc_id = 5")), after)
    assert (added.count(), removed.count()) == (1, 2)


def test_unchanged_texts_are_left_out_before_they_move(spark):
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("key"))
    wanted = rows.where("id % 100 = 7")
    found = {row.id for row in possible_matches(rows, wanted.select("key"), "key").collect()}
    assert {row.id for row in wanted.collect()} <= found and len(found) < 210
    assert possible_matches(rows, wanted.limit(0), "key").isEmpty()
    # The rows are filtered where they are read.
    after = spark.createDataFrame([(1, "a", "s", "en")], "doc_id long, text string, source string, lang string")
    for part in changed_documents(after, after):
        assert "BroadcastHashJoin" in part._jdf.queryExecution().executedPlan().toString()
