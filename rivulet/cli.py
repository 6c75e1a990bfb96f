"""Command line for the jobs.

``python -m rivulet.cli totals <store>``, ``mine <file> <out>``,
``line-words <host> <port>`` and ``topic-words <brokers> <group> <topics> <readers>``.
"""

from __future__ import annotations

import argparse


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="rivulet")
    sub = p.add_subparsers(dest="job", required=True)
    t = sub.add_parser("totals", help="sum stored per-batch team counts and print the top and bottom teams")
    t.add_argument("store")
    t.add_argument("-k", type=int, default=100)
    m = sub.add_parser("mine", help="mine frequent itemsets and association rules from a basket file")
    m.add_argument("baskets")
    m.add_argument("out")
    m.add_argument("--support", type=float, default=0.02)
    m.add_argument("--confidence", type=float, default=0.6)
    m.add_argument("--partitions", type=int, default=10)
    lw = sub.add_parser("line-words", help="word counts per 5-second batch of a text line feed")
    lw.add_argument("host")
    lw.add_argument("port", type=int)
    lw.add_argument("--checkpoint", default="checkpoint/line-words")
    tw = sub.add_parser("topic-words", help="word counts over the last 60 seconds, every 2 seconds, from broker topics")
    tw.add_argument("brokers")
    tw.add_argument("group")
    tw.add_argument("topics", help="comma-separated topic list")
    tw.add_argument("readers", type=int)
    tw.add_argument("--checkpoint", default="checkpoint/topic-words")
    tw.add_argument("--out", default="out/topic-words", help="folder that keeps the counts")
    a = p.parse_args(argv)

    from rivulet.session import build_session

    spark = build_session(f"rivulet-{a.job}")
    if a.job == "totals":
        from rivulet.plans.store import ranked_totals

        ranked_totals(spark, a.store, a.k, echo=print)
    elif a.job == "mine":
        from rivulet.plans.baskets import mine_basket_file

        written = mine_basket_file(spark, a.baskets, a.out, a.support, a.confidence, a.partitions)
        print(f"wrote {written.count()} lines to {a.out}")
    elif a.job == "line-words":
        from rivulet.sources.feeds import line_feed
        from rivulet.streaming.word_jobs import LineFeedWordCounts

        LineFeedWordCounts(line_feed(spark, a.host, a.port), a.checkpoint).start("5 seconds").awaitTermination()
    else:
        from rivulet.sources.feeds import broker_stream
        from rivulet.streaming.word_jobs import TopicWordCounts

        records = broker_stream(spark, a.brokers, a.topics, group=a.group, readers=a.readers)
        TopicWordCounts(records, a.checkpoint, a.out).start("2 seconds").awaitTermination()


if __name__ == "__main__":
    main()
