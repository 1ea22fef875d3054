"""Command line: ``python -m typewise <mode> ...``.

Modes:

* ``predict FOLDER SOURCE_FILE MODEL_TSV OUT`` - nearest class of each valid
  author of one corpus file under a model file; predictions go to OUT as TSV.
* ``train FOLDER SOURCE_FILE MODEL_OUT [--gold GOLD_FILE]`` - train a model;
  with ``--gold`` score it on that file, otherwise split SOURCE_FILE
  (seeded, stratified) and score it on the held-out test set.  Prints the
  evaluation row as JSON.

FOLDER holds the tables (corpus, accounts, statuses, lexicon, ...).
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from typewise.plans import experiments, models


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="typewise")
    sub = parser.add_subparsers(dest="mode", required=True)
    p = sub.add_parser("predict")
    p.add_argument("folder")
    p.add_argument("source_file")
    p.add_argument("model")
    p.add_argument("out")
    t = sub.add_parser("train")
    t.add_argument("folder")
    t.add_argument("source_file")
    t.add_argument("model_out")
    t.add_argument("--gold")
    t.add_argument("--seed", type=int, default=42)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("typewise").getOrCreate()
    if args.mode == "predict":
        n = models.predict_with_model_file(spark, args.folder, args.source_file, args.model, args.out).count()
        print(json.dumps({"predictions": n, "output": args.out}))
        return
    if args.gold:
        result = experiments.train_evaluate(spark, args.folder, args.source_file, args.gold, output=args.model_out)
    else:
        result = experiments.split_train_evaluate(spark, args.folder, args.source_file, seed=args.seed,
                                                  output=args.model_out)
    print(json.dumps(result.first().asDict()))


if __name__ == "__main__":
    main()
