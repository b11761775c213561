"""Export a feed as dated CSV files in the format read by `DatedFiles`."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from datetime import date
from functools import partial
from itertools import product

from daytally.feed import ENTITIES, FIELDS, Feed
from daytally.functions.dates import file_name
from daytally.session import run_concurrently
from daytally.sources.dated_files import CSV_DIALECT
from daytally.storage.folder import Folder


def write_dated_files(
    feed: Feed, root: str, ordered_entities: Collection[str] = ENTITIES
) -> list[date]:
    """Write the three entity files for each day in the feed and return the days written.

    Each output is a directory of part files, so that a large day can be written in parallel. Entities in
    `ordered_entities` are sorted by `row_id` across part files; the others are written without a shuffle. An
    entity with no rows for a day gets a header-only file. Existing files are never overwritten.
    """
    spark = feed.orders.sparkSession
    folder = Folder(spark, root)
    staging_dir = f"_draft-{uuid.uuid4().hex}"

    def stage_entity(entity: str) -> None:
        df = (
            feed.entity(entity).orderBy("batch_date", "row_id")
            if entity in ordered_entities
            else feed.entity(entity)
        )
        writer = df.select("batch_date", *FIELDS[entity]).write.options(**CSV_DIALECT)
        writer.partitionBy("batch_date").csv(folder.address(f"{staging_dir}/{entity}"))

    run_concurrently(spark, *(partial(stage_entity, entity) for entity in ENTITIES))
    staged_paths = {
        (
            entity,
            date.fromisoformat(partition.removeprefix("batch_date=")),
        ): f"{staging_dir}/{entity}/{partition}"
        for entity in ENTITIES
        for partition in folder.names(f"{staging_dir}/{entity}")
    }
    days = sorted({day for _, day in staged_paths})
    for entity, day in product(ENTITIES, days):
        if (entity, day) in staged_paths:
            folder.move(staged_paths[entity, day], file_name(entity, day))
        else:
            folder.add(
                file_name(entity, day), (",".join(FIELDS[entity]) + "\n").encode()
            )
    return days
