import csv
import glob
import os
import tempfile
from datetime import datetime
from manyfold.sources.competition import FEATURE_FILES, Competition


def test_ingest_job_writes_samples_and_quarantine_idempotently(spark, odd_folder):
    from manyfold.sources.competition import quarantine_table
    from manyfold.sources.ingest import ingest_folder
    out = tempfile.mkdtemp()
    first = ingest_folder(spark, odd_folder, out).count()
    again = ingest_folder(spark, odd_folder, out).count()
    comp = Competition(spark, odd_folder)
    assert first == again == comp.samples.count()
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == quarantine_table(comp).count()


def test_line_table_written_by_dataset_and_split(spark, folder):
    from manyfold.sources.competition import scan_csv
    from manyfold.sources.ingest import write_lines
    out = tempfile.mkdtemp()
    written = write_lines(spark, folder, out)
    assert written.count() == scan_csv(spark, folder).count()
    assert glob.glob(os.path.join(out, "lines", "dataset=*", "split=test"))
