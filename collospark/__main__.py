"""Command line: ``python -m collospark <job> ...`` (or through ``spark-submit``).

Jobs:
  extract       the whole analysis from stop-word, 1-gram and 2-gram locations to an
                output location (stages, quarantine and report); ``--resume``
                reuses the completed stages a stopped run left there
  convert       ingest both record tables into one typed table partitioned by
                order and decade, plus the quarantine
  land          turn delivered SequenceFiles into record tables
  resume-words  reuse a stored word-count stage, count pairs from raw 2-grams,
                join, score and rank
"""

from __future__ import annotations

import argparse

from collospark.plans import ingest, jobs
from collospark.schemas import DEFAULT_TOP_K, STAGE_NAMES
from collospark.session import build_session
from collospark.sources.records import read_ngram_lines


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="collospark", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="job", required=True)

    ex = sub.add_parser("extract", help="run the whole analysis")
    ex.add_argument("--stopwords", required=True)
    ex.add_argument("--unigrams", required=True)
    ex.add_argument("--bigrams", required=True)
    ex.add_argument("--output", required=True)
    ex.add_argument("--k", type=int, default=DEFAULT_TOP_K)
    ex.add_argument("--method", choices=["stable", "direct"], default="stable")
    ex.add_argument("--format", choices=["parquet", "text", "sequencefile"], default="parquet")
    ex.add_argument("--resume", action="store_true")
    ex.add_argument("--until", choices=list(STAGE_NAMES) + ["report"])

    cv = sub.add_parser("convert", help="ingest record tables into a typed table")
    cv.add_argument("--unigrams", required=True)
    cv.add_argument("--bigrams", required=True)
    cv.add_argument("--output", required=True)
    cv.add_argument("--format", choices=["parquet", "text", "sequencefile"], default="parquet")

    ld = sub.add_parser("land", help="turn SequenceFiles into record tables")
    ld.add_argument("--unigrams", required=True)
    ld.add_argument("--bigrams", required=True)
    ld.add_argument("--output", required=True)

    rw = sub.add_parser("resume-words", help="finish from a stored word-count stage")
    rw.add_argument("--word-counts", required=True)
    rw.add_argument("--bigrams", required=True)
    rw.add_argument("--stopwords", required=True)
    rw.add_argument("--output", required=True)
    rw.add_argument("--k", type=int, default=DEFAULT_TOP_K)
    rw.add_argument("--format", choices=["parquet", "text", "sequencefile"], default="parquet")

    args = parser.parse_args(argv)
    spark = build_session(f"collospark-{args.job}")
    if args.job == "extract":
        jobs.run_collocation_job(spark, args.stopwords, args.unigrams, args.bigrams, args.output,
                                 k=args.k, method=args.method, input_format=args.format,
                                 resume=args.resume, until=args.until)
    elif args.job == "convert":
        ingest.convert_corpus(read_ngram_lines(spark, args.unigrams, args.format),
                              read_ngram_lines(spark, args.bigrams, args.format), args.output)
    elif args.job == "land":
        ingest.land_sequence_files(spark, args.unigrams, args.bigrams, args.output)
    else:
        jobs.resume_from_word_count_folder(spark, args.word_counts, args.bigrams, args.stopwords,
                                           args.output, k=args.k, input_format=args.format)
    spark.stop()


if __name__ == "__main__":
    main()
