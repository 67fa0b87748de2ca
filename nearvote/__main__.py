"""Command line: `python -m nearvote <job> <tables folder> <output folder>`.

Jobs: recognize (predictions, quarantine and stage files), word-count and
document-word-count (`word<TAB>count` text), resume (finish stopped runs), compact (training bitmaps as one
table), binarize (images to bitmaps), recognize-images.
"""

from __future__ import annotations

import argparse

from nearvote.plans import jobs
from nearvote.session import build_session

JOBS = {
    "recognize": jobs.run_recognition,
    "word-count": jobs.run_word_count,
    "document-word-count": jobs.run_document_word_count,
    "resume": jobs.run_resume,
    "compact": jobs.run_compact,
    "binarize": jobs.run_binarize,
    "recognize-images": jobs.run_image_recognition,
}


def main() -> None:
    p = argparse.ArgumentParser(prog="nearvote")
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("tables", help="folder with one <table>.parquet per input table")
    p.add_argument("out", help="output folder (must not exist, except to resume again)")
    p.add_argument("--master", default=None)
    a = p.parse_args()
    spark = build_session(a.master)
    JOBS[a.job](spark, a.tables, a.out)


if __name__ == "__main__":
    main()
