"""Command-line runner for the report jobs.

    python -m tallyframe.jobs numeronym_report <input_dir> <output_dir> [--min-count 10]

``input_dir`` holds the tables (one Parquet file or folder per table);
``output_dir`` receives the report and is replaced on every run. Outside a
cluster launcher the session runs locally on all cores.
"""

from __future__ import annotations

import argparse

from tallyframe.plans import airline, books, catalogue, depots, dna, films, kvstore, ledger, matrix, proteins, wards, web
from tallyframe.session import build_session
from tallyframe.sources.rawfiles import import_files

JOBS = {
    "numeronym_report": books.write_numeronym_report,
    "word_length_report": books.write_word_length_report,
    "kmer_report": dna.write_kmer_report,
    "web_degree_report": web.write_web_degree_report,
    "parse_web_links": web.write_parsed_web_links,
    "protein_expected_degree_report": proteins.write_protein_expected_degree_report,
    "validate_protein_links": proteins.write_validated_protein_links,
    "clean_film_records": films.write_clean_film_records,
    "film_duration_by_country_report": films.write_film_duration_by_country_report,
    "film_top_rated_year_genre_report": films.write_film_top_rated_year_genre_report,
    "movie_catalogue_report": catalogue.write_movie_catalogue_report,
    "sentiment_top_words_report": airline.write_sentiment_top_words_report,
    "airline_top_complaint_report": airline.write_airline_top_complaint_report,
    "matvec_dense_report": matrix.write_matvec_dense_report,
    "kv_store_replay": kvstore.write_kv_store_replay,
    "kv_snapshot_compaction": kvstore.write_kv_snapshot_compaction,
    "stock_ledger_replay": ledger.write_stock_ledger_replay,
    "ledger_hot_account_replay": depots.write_ledger_hot_account_replay,
    "ward_occupancy_report": wards.write_ward_occupancy_report,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyframe.jobs", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--min-count", type=int, help="numeronym_report: smallest count kept")
    parser.add_argument("--threshold", type=float, help="protein_expected_degree_report: probability threshold")
    parser.add_argument("--min-score", type=float, help="film_top_rated_year_genre_report: score to exceed")
    parser.add_argument("--raw", action="append", default=[], metavar="TABLE=PATH",
                        help="take this table from a raw text or CSV file; input_dir then receives the tables")
    parser.add_argument("--master", help="Spark master when not started by a cluster launcher")
    args = parser.parse_args(argv)
    extra = {}
    if args.min_count is not None:
        extra["min_count"] = args.min_count
    if args.threshold is not None:
        extra["threshold"] = args.threshold
    if args.min_score is not None:
        extra["min_score"] = args.min_score
    spark = build_session(master=args.master)
    if args.raw:
        import_files(spark, dict(pair.split("=", 1) for pair in args.raw), args.input_dir)
    JOBS[args.job](spark, args.input_dir, args.output_dir, **extra)


if __name__ == "__main__":
    main()
