"""Store of current data blocks, bucketed by company so that enrichment never shuffles them.

Payloads are much larger than match results and change far less often, so they are bucketed once.
After that, a refresh shuffles only the new fetches, and enrichment shuffles only the result rows.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, map_filter, map_from_arrays, size, when

from firmmatch.operators.blocks import append_data, get_current_versions
from firmmatch.operators.joins import bucketed_lookup, estimate_size_bytes
from firmmatch.sources.arrivals import read_files
from firmmatch.sources.bucketed import BucketedTable, estimate_num_buckets
from firmmatch.sources.output import Output
from firmmatch.sources.tables import file_labels, read_table, table_path
from firmmatch.validation import require_block_ids


class CompanyStore:
    """Bucketed table with one row per company and one column per block, for column pruning."""

    def __init__(self, output: Output):
        self.spark = output.spark
        self.table = BucketedTable(output, "company_store", "duns")

    def refresh(self, input_dir: str, block_ids: Sequence[str]) -> int:
        """Sync with ``data_blocks`` in ``input_dir`` and return the number of files read.

        New files are merged incrementally. The store is fully rebuilt if a file was modified or
        removed, or if a requested block is missing. Previously stored blocks are retained.
        """
        require_block_ids(block_ids)
        blocks = read_table(self.spark, input_dir, "data_blocks")
        layout = self.table.layout
        labels_by_file = file_labels(blocks)
        processed_labels = set(layout.get("files", ()))
        all_block_ids = list(dict.fromkeys([*layout.get("block_ids", ()), *block_ids]))
        metadata = {
            "files": sorted(labels_by_file.values()),
            "block_ids": all_block_ids,
        }
        num_buckets = estimate_num_buckets(estimate_size_bytes(blocks))
        if all_block_ids != layout.get("block_ids") or not processed_labels <= set(
            labels_by_file.values()
        ):
            self.table.replace(
                get_current_versions(blocks, all_block_ids), num_buckets, **metadata
            )
            return len(labels_by_file)

        if new_files := [
            file
            for file, label in labels_by_file.items()
            if label not in processed_labels
        ]:
            fetches = read_files(
                blocks, table_path(input_dir, "data_blocks"), new_files
            )
            merged = self._with_newer(get_current_versions(fetches, all_block_ids))
            reuse_buckets = num_buckets <= 2 * layout["buckets"]
            self.table.replace(
                merged,
                layout["buckets"] if reuse_buckets else num_buckets,
                reuse_buckets,
                **metadata,
            )
        return len(new_files)

    def append_data(
        self, matches: DataFrame, block_ids: Sequence[str], run_date: date | None = None
    ) -> DataFrame:
        """Enrich matches with ``blocks.append_data``, using the blocks as of the last refresh."""
        require_block_ids(block_ids)
        stored_ids = self.table.layout.get("block_ids", [])
        requested_ids = list(dict.fromkeys(block_ids))
        if missing_ids := [
            block_id for block_id in requested_ids if block_id not in stored_ids
        ]:
            raise ValueError(f"the store lacks these blocks: {', '.join(missing_ids)}")
        payloads = (
            F.col(f"version_{stored_ids.index(block_id)}.payload")
            for block_id in requested_ids
        )
        payload_map = map_from_arrays(lit(requested_ids), array(*payloads))
        non_null_payloads = map_filter(
            payload_map, lambda _, payload: payload.isNotNull()
        )
        data_col = when(size(non_null_payloads) > 0, non_null_payloads).alias(
            "append_data"
        )
        companies = self.table.read().select("duns", data_col)
        return append_data(matches, companies, run_date, bucketed_lookup)

    def _with_newer(self, updates: DataFrame) -> DataFrame:
        joined = (
            self.table.read().alias("old").join(updates.alias("new"), "duns", "full")
        )
        latest_exprs = (
            f"greatest(old.{col}, new.{col}) AS {col}" for col in updates.columns[1:]
        )
        return joined.selectExpr("duns", *latest_exprs)
