"""Round trips through stage files and the report, and the restartable job."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from collospark.plans import jobs
from collospark.plans.ingest import land_sequence_files
from collospark.plans.pipeline import extract_collocations
from collospark.sinks.stages import stage_lines_of, write_report, write_stage
from collospark.sources.records import read_ngram_lines
from collospark.sources.stages import read_stage_folder
from collospark.tables import CorpusTables
from tests.conftest import data_dir
from tests.corpus import GOLDEN_BIGRAMS, GOLDEN_TOP, golden


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="collospark-test-")


def test_every_stage_round_trips_through_text(spark, scratch):
    t = CorpusTables(spark, data_dir("sf0.01"))
    tables = jobs.stage_tables(t.unigram_lines, t.bigram_lines, t.stopword_lines)
    columns = {"decade_totals": ["decade", "n"], "unigram_counts": ["decade", "word", "c", "n"],
               "bigram_counts": ["decade", "w1", "w2", "c12"],
               "first_joined": ["decade", "w1", "w2", "c12", "c1", "n"],
               "scores": ["decade", "w1", "w2", "llr"]}
    for stage, table in tables.items():
        path = os.path.join(scratch, stage)
        write_stage(table, path, stage)
        back = jobs.StageFolder(spark, scratch).read(stage, path)
        assert _rows(back, columns[stage]) == _rows(table, columns[stage]), stage


def test_score_lines_use_java_notation(spark):
    df = spark.createDataFrame([("a", "b", 199, 19.409265), ("c", "d", 200, 12939000.0)],
                               "w1 string, w2 string, decade int, llr double")
    lines = sorted(r["line"] for r in stage_lines_of("scores", df).collect())
    assert lines == ["a\tb\t199\t19.409265\t", "c\td\t200\t1.2939E7\t"]


def test_writers_refuse_to_overwrite(spark, scratch):
    df = spark.createDataFrame([(199, 5)], "decade int, n long")
    path = os.path.join(scratch, "totals")
    write_stage(df, path, "decade_totals")
    with pytest.raises(Exception):
        write_stage(df, path, "decade_totals")


def test_report_has_one_ordered_file_per_decade(spark, scratch):
    uni, big, stop = golden(spark)
    path = os.path.join(scratch, "report")
    write_report(extract_collocations(uni, big, stop), path)
    decades = sorted(d for d in os.listdir(path) if d.startswith("decade="))
    assert decades == ["decade=199", "decade=200"]
    for d in decades:
        files = [f for f in os.listdir(os.path.join(path, d)) if f.startswith("part-")]
        assert len(files) == 1
        with open(os.path.join(path, d, files[0]), encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        want = [r for r in GOLDEN_TOP if r[0] == int(d[len("decade="):])]
        assert [ln.split("\t")[0] for ln in lines] == [f"{r[0]} {r[2]} {r[3]}" for r in want]


def _golden_files(spark, scratch):
    uni, big, stop = golden(spark)
    paths = {}
    for name, df in (("unigrams", uni), ("bigrams", big), ("stopwords", stop)):
        paths[name] = os.path.join(scratch, f"{name}.parquet")
        df.write.parquet(paths[name])
    return paths


def test_reading_a_written_stage_back_shuffles_nothing(spark, scratch):
    p = _golden_files(spark, scratch)
    pairs = jobs.run_collocation_job(spark, p["stopwords"], p["unigrams"], p["bigrams"], os.path.join(scratch, "out"),
                                     until="bigram_counts")
    assert pairs.count() and "Exchange" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_job_refuses_an_existing_output(spark, scratch):
    p = _golden_files(spark, scratch)
    out = os.path.join(scratch, "out")
    jobs.run_collocation_job(spark, p["stopwords"], p["unigrams"], p["bigrams"], out)
    with pytest.raises(FileExistsError):
        jobs.run_collocation_job(spark, p["stopwords"], p["unigrams"], p["bigrams"], out)


@pytest.mark.parametrize("stop_after", ["decade_totals", "bigram_counts", "scores"])
def test_restart_reuses_complete_stages_and_matches(spark, scratch, stop_after):
    p = _golden_files(spark, scratch)
    args = (p["stopwords"], p["unigrams"], p["bigrams"])
    whole = jobs.run_collocation_job(spark, *args, os.path.join(scratch, "whole"))
    out = os.path.join(scratch, "restarted")
    jobs.run_collocation_job(spark, *args, out, until=stop_after)
    # A made-up attempt folder with no success marker, as a stop mid-write leaves it.
    os.makedirs(os.path.join(out, "first_joined", "attempt-0-interrupted"))
    with open(os.path.join(out, "first_joined", "attempt-0-interrupted", "part-00000"), "w") as fh:
        fh.write("junk\tline\n")
    kept = os.listdir(os.path.join(out, "decade_totals"))
    again = jobs.run_collocation_job(spark, *args, out, resume=True)
    assert os.listdir(os.path.join(out, "decade_totals")) == kept
    assert _rows(again, ["decade", "rank", "w1", "w2"]) == _rows(whole, ["decade", "rank", "w1", "w2"])
    report = os.listdir(os.path.join(out, "report"))
    assert len(report) == 1


def test_text_records_load_like_the_table(spark, scratch):
    path = os.path.join(scratch, "bigrams.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(GOLDEN_BIGRAMS) + "\n")
    lines = read_ngram_lines(spark, path, "text")
    assert sorted(r["line"] for r in lines.collect()) == sorted(GOLDEN_BIGRAMS)


# Made-up records that a text file could not hold, or would change.
ODD_RECORDS = ["two\nlines", "", "carriage\r", "tabs\t\t\t", " spaces ", '"quoted"', "\u200fשלום😀", "x" * 100_000, "two\nlines"]


def test_sequence_file_records_are_read_character_for_character(spark, scratch):
    for name, lines in (("a", ODD_RECORDS), ("b", GOLDEN_BIGRAMS)):
        spark.sparkContext.parallelize(list(enumerate(lines)), 1).saveAsSequenceFile(f"{scratch}/{name}.seq")
    lines = read_ngram_lines(spark, [f"{scratch}/a.seq/part-00000", f"{scratch}/b.seq"], "sequencefile")
    assert sorted(r["line"] for r in lines.collect()) == sorted(ODD_RECORDS + GOLDEN_BIGRAMS)
    assert {r[0] for r in lines.select("source_file").collect()} == {"part-00000"}
    assert lines.select("rec_id").distinct().count() == lines.count()


def test_records_keep_the_name_of_their_file(spark, scratch):
    for name in ("one.seq", "two.seq"):
        spark.sparkContext.parallelize([(1, name)], 1).saveAsSequenceFile(f"{scratch}/{name}-parts")
        os.rename(f"{scratch}/{name}-parts/part-00000", f"{scratch}/{name}")
    landed = land_sequence_files(spark, f"{scratch}/one.seq", f"{scratch}/two.seq", f"{scratch}/landed")
    assert sorted(map(tuple, landed.collect())) == [(1, "one.seq", "one.seq"), (2, "two.seq", "two.seq")]
    with pytest.raises(FileExistsError):
        land_sequence_files(spark, f"{scratch}/one.seq", f"{scratch}/two.seq", f"{scratch}/landed")


def test_a_damaged_sequence_file_fails(spark, scratch):
    spark.sparkContext.parallelize(list(enumerate(GOLDEN_BIGRAMS)), 1).saveAsSequenceFile(f"{scratch}/whole")
    with open(f"{scratch}/whole/part-00000", "rb") as whole, open(f"{scratch}/cut.seq", "wb") as cut:
        cut.write(whole.read()[:-7])
    with pytest.raises(Exception, match="EOF"):
        read_ngram_lines(spark, f"{scratch}/cut.seq", "sequencefile").collect()


def test_stage_folder_reader_names_part_files(spark, scratch):
    df = spark.createDataFrame([(199, 5), (200, 7)], "decade int, n long")
    path = os.path.join(scratch, "totals")
    write_stage(df.repartition(2), path, "decade_totals")
    read = read_stage_folder(spark, path, "decade_totals")
    assert all(r["part_file"].startswith("part-") for r in read.collect())
    assert read.where(F.col("stage") != "decade_totals").count() == 0


def test_read_stage_reads_text_and_parquet(spark, scratch):
    from collospark.sources.stages import read_stage
    df = spark.createDataFrame([(199, 5), (199, 2), (200, 7)], "decade int, n long")
    write_stage(df, os.path.join(scratch, "t"), "decade_totals")
    write_stage(df, os.path.join(scratch, "p"), "decade_totals", fmt="parquet")
    assert sorted(map(tuple, read_stage(spark, os.path.join(scratch, "t"), "decade_totals").collect())) == [(199, 7), (200, 7)]
    assert read_stage(spark, os.path.join(scratch, "p"), "decade_totals", "parquet").count() == 3


def test_stage_line_quarantine_is_written_once(spark, scratch):
    t = CorpusTables(spark, data_dir("sf0.01"))
    out = os.path.join(scratch, "stage-quarantine")
    written = jobs.quarantine_stage_lines(t.stage_lines, out)
    assert written.count() > 0
    assert set(written.columns) == {"row_id", "stage", "part_file", "line", "reason"}
    with pytest.raises(FileExistsError):
        jobs.quarantine_stage_lines(t.stage_lines, out)


def test_resume_needs_the_stored_word_counts(spark, scratch):
    p = _golden_files(spark, scratch)
    with pytest.raises(FileNotFoundError):
        jobs.resume_from_word_count_folder(spark, os.path.join(scratch, "missing"), p["bigrams"],
                                           p["stopwords"], os.path.join(scratch, "out"))


def test_resume_from_a_word_count_folder_matches(spark, scratch):
    p = _golden_files(spark, scratch)
    whole = jobs.run_collocation_job(spark, p["stopwords"], p["unigrams"], p["bigrams"],
                                     os.path.join(scratch, "whole"), until="unigram_counts")
    stage = jobs.StageFolder(spark, os.path.join(scratch, "whole")).committed("unigram_counts")
    top = jobs.resume_from_word_count_folder(spark, stage, p["bigrams"], p["stopwords"],
                                             os.path.join(scratch, "resumed"))
    assert whole.count() > 0
    assert sorted(tuple(r)[:4] for r in top.collect()) == [r[:4] for r in GOLDEN_TOP]
