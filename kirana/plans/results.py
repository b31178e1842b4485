"""The result of a batch job: a main report plus the tables it produces.

Jobs never mutate their inputs.  They return new versions of the tables they
change, event logs (notifications, price audit rows) and rejected requests.
``write`` stores every output in a folder of its own under the given one.  A
job that was stopped can be run again into the same folder; one that finished
there is not run again, because every decision and generated id in the jobs is
a deterministic function of the inputs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from kirana.sources import storage

#: Tables written at the same time: small ones leave most of a cluster idle.
WRITES = 4


def write_tables(tables: dict[str, DataFrame], folder: str) -> None:
    """Write every table to its own folder in ``folder``, packed like the tables that jobs read."""
    with ThreadPoolExecutor(WRITES) as pool:
        writes = [pool.submit(inheritable_thread_target(df.sparkSession)(df.write.option("compression", "zstd").parquet), f"{folder}/{name}")
                  for name, df in tables.items()]
        for write in writes:
            write.result()


@dataclass
class JobResult:
    report: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.report if name == "report" else self.tables[name]

    def write(self, out_dir: str) -> str:
        """Write the report and all tables under ``out_dir``; returns the folder that holds them."""
        spark = self.report.sparkSession
        done = storage.finished_attempt(spark, out_dir)
        if done:
            return done
        attempt = storage.new_attempt(out_dir)
        write_tables({**self.tables, "report": self.report}, attempt)
        storage.mark_done(spark, attempt)
        return attempt

    def store(self, out_dir: str) -> DataFrame:
        """Write every output under ``out_dir`` and return the report as read back from there."""
        folder = self.write(out_dir)
        return self.report.sparkSession.read.schema(self.report.schema).parquet(f"{folder}/report")
