"""Lead and lag, backtest, bursts, history, alerts, and the forecast tested quarter by quarter."""

from __future__ import annotations

import numpy as np
import pytest

from postmarket.plans import classifier, signals
from postmarket.schemas import INSTAGRAM_POSTS
from postmarket.session import scratch_dir
from postmarket.sources import files, tables
from postmarket.streaming import alerts, engagement

from .conftest import assert_same_rows


def test_walk_forward_learns_from_the_past_alone(spark, odd_dir):
    out = scratch_dir(spark, "walk")
    found = classifier.walk_forward_accuracy(spark, odd_dir, out)
    assert_same_rows(found.drop("correct", "accuracy"), classifier.WALK_FORWARD_BASELINE_SQL, odd_dir)
    written = spark.read.parquet(f"{out}/predictions").where("label = prediction")
    hits = {(r.company, r.cutoff): r["count"] for r in written.groupBy("company", "cutoff").count().collect()}
    assert all(hits.get((r.company, r.cutoff), 0) == r.correct for r in found.collect())


def test_rotations_equal_a_plain_loop():
    picks = np.random.default_rng(2)
    for n in (30, 31, 64):
        likes, returns = picks.integers(0, 50, n).astype(float), picks.normal(size=n)
        corr, p_value = signals.lagged_correlation(likes, returns)
        rotated = [np.corrcoef(likes, np.roll(returns, k))[0, 1] for k in range(n)]
        assert corr == pytest.approx(rotated[0])
        assert p_value == np.mean(np.abs(rotated) >= abs(rotated[0]) - 1e-9)
    assert signals.lagged_correlation(likes[:29], returns[:29]) == (None, None)
    assert signals.lagged_correlation(np.ones(40), picks.normal(size=40)) == (None, None)


def test_lead_lag_pairs_likes_with_later_returns(spark, odd_dir):
    found = {(r.platform, r.lag): r for r in signals.lead_lag_profile(spark, odd_dir).collect()
             if r.company == "brightvanehq"}
    bars = (tables.stock_bars(spark, odd_dir).where("company = 'brightvanehq'").select("Date", "Close")
            .distinct().toPandas().sort_values("Date", ignore_index=True))
    posts = (tables.instagram_posts(spark, odd_dir).where("company = 'brightvanehq'")
             .selectExpr("id", "likesCount", "try_to_date(substr(timestamp, 1, 10), 'yyyy-MM-dd') AS day",
                         "timestamp RLIKE '^[0-9]{4}-' AS dated").distinct().where("dated").toPandas())
    likes = [0] * len(bars)
    used = []
    for post in posts.itertuples():
        later = [k for k, day in enumerate(bars["Date"]) if day >= post.day]
        if later and post.day >= bars["Date"][0]:
            used.append(later[0])
            likes[later[0]] += 0 if np.isnan(post.likesCount) else post.likesCount
    for lag in (-10, 0, 3):
        pairs = [(likes[s], bars["Close"][s + lag] / bars["Close"][s + lag - 1] - 1)
                 for s in range(min(used), max(used) + 1) if 1 <= s + lag < len(bars)]
        row = found["instagram", lag]
        assert row.pairs == len(pairs) and row.corr == pytest.approx(np.corrcoef(*zip(*pairs))[0, 1])


def test_alerts_do_not_depend_on_batches(spark, tmp_path):
    # Made-up posts of one company, one an hour; id 7 comes twice.
    likes = [10, 10, 10, 10, 100, 84, 85, 31, None, 500, 5, *[10] * 20, 30, 31, 40]
    rows = [(k, f"2024-01-{1 + k // 24:02d} {k % 24:02d}:00:00", n) for k, n in enumerate(likes)]
    rows.insert(12, rows[7])

    def run(cuts: list[int]) -> set[tuple]:
        base = str(tmp_path / f"cuts-{len(cuts)}")
        for start, end in zip([0, *cuts], [*cuts, len(rows)]):
            part = spark.createDataFrame(rows[start:end], "id long, at string, likesCount long").selectExpr(
                *[{"id": "id", "likesCount": "likesCount", "company": "'acme' AS company",
                   "scraped_at": "CAST(at AS timestamp_ntz) AS scraped_at"}.get(
                    f.name, f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}") for f in INSTAGRAM_POSTS])
            part.write.mode("append").parquet(f"{base}/in")
            alerts.start_alerts(engagement.read_post_stream(spark, f"{base}/in"), f"{base}/out",
                                f"{base}/checkpoint", available_now=True).awaitTermination()
        found = spark.read.parquet(f"{base}/out").collect()
        assert len(found) == len({r.id for r in found})
        return {(r.id, r.recent_posts, round(r.recent_mean, 6)) for r in found}

    want, recent = set(), []
    for k, n in enumerate(likes):
        if n is not None:
            if len(recent) >= 5 and n > 3 * sum(recent) / len(recent):
                want.add((k, len(recent), round(sum(recent) / len(recent), 6)))
            recent = [*recent, n][-20:]
    assert want and run([]) == run([3, 9, 20]) == want


def test_column_types_come_from_all_values(spark, tmp_path):
    for company, lines in (("007", ["1,1,2023-01-05,9,,x"] * 3), ("2023-01-01", [
            "12345678901,1.5e3,2023-02-30,2023-01-05,,7"])):
        folder = tmp_path / f"company={company}"
        folder.mkdir()
        (folder / "a.csv").write_text("\n".join(["whole,number,no_day,mixed,none,text", *lines]))
    found = files.read_csv_inferred(spark, str(tmp_path))
    assert [t for _, t in found.dtypes] == ["string", "bigint", "double", "string", "string", "string",
                                            "string"]
    assert {r.company for r in found.collect()} == {"007", "2023-01-01"}
    assert found.count() == 4
