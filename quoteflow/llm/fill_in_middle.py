"""Fill-in-the-middle samples: documents cut in three, the middle part moved to the end.

A text is a row of units, by default its code points, held in an indexable skip list.  Each
node carries how many units and how many code points it covers; a node of an express lane
covers several nodes of the lane below.  Both cuts are drawn as unit ranks.  A descent adds
up widths from the top lane down and arrives at the code point where the unit of that rank
begins, without walking over the text.

All draws come from a hash of the document's id, so a rerun gives the same samples.

Defined cases: a missing or empty text stays plain, and so does one that holds a marker, since
it could not be told apart again; a missing ``doc_id`` draws as an empty one; rows that repeat
an id draw the same ranks, each on its own text; very long texts are cut whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from quoteflow.llm.common import id_and_text

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Documents in a hundred that stay plain, and transformed ones in a hundred that begin with the suffix.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
#: Nodes that one node of the next express lane covers.
LANE_STEP = 16
#: Documents whose samples a task holds at once.
BATCH_DOCUMENTS = 500


class SkipList:
    """Lanes over the units of a text, from the units themselves up to the widest nodes."""

    def __init__(self, code_points: np.ndarray):
        """``code_points`` is the width of every unit, in order."""
        self.lanes = [(np.ones(len(code_points), np.int64), code_points)]
        while len(self.lanes[-1][0]) > LANE_STEP:
            begins = np.arange(0, len(self.lanes[-1][0]), LANE_STEP)
            self.lanes.append(tuple(np.add.reduceat(widths, begins) for widths in self.lanes[-1]))

    def position(self, rank: int) -> int:
        """Code points before the unit of this rank; all of them for a rank past the last unit."""
        node = position = 0
        for units, code_points in reversed(self.lanes):
            while node < len(units) and units[node] <= rank:
                rank -= units[node]
                position += code_points[node]
                node += 1
            node *= LANE_STEP
        return int(position)


def unit_widths(text: str, unit: re.Pattern | None) -> np.ndarray:
    """Code points of each unit: a match with what lies before it; the last takes the rest, too."""
    if unit is None:
        return np.ones(len(text), np.int64)
    ends = [match.end() for match in unit.finditer(text) if match.end() > match.start()]
    return np.diff([0, *ends[:-1], len(text)]) if text else np.zeros(0, np.int64)


def sample(doc_id: object, text: str, unit: re.Pattern | None, seed: int) -> tuple:
    """``text, form, n_units, prefix_chars, middle_chars`` of one document's sample."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, plain, order = (int(digest[at:at + 8], 16) for at in range(0, 32, 8))
    widths = unit_widths(text, unit)
    n = len(widths)
    if not text or plain % 100 >= 100 - PLAIN_PERCENT or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return text, "plain", n, None, None
    units = SkipList(widths)
    begin, end = map(units.position, sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:begin], text[begin:end], text[end:]
    if order % 100 < SUFFIX_FIRST_PERCENT:
        return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", "spm", n, begin, end - begin
    return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", "psm", n, begin, end - begin


def samples(docs: DataFrame, unit: str | None = None, seed: int = 1) -> DataFrame:
    """``doc_id, text, form, n_units, prefix_chars, middle_chars``: one sample per document.

    ``form`` is ``plain``, ``psm`` (prefix, suffix, middle) or ``spm``.  ``unit`` is a regular
    expression for one unit, such as ``\\S+`` to cut between words; without it, units are code
    points.  Rows stream through; nothing is shuffled.
    """
    rows = id_and_text(docs)
    schema = StructType([rows.schema["doc_id"], *_parse_datatype_string(
        "text string, form string, n_units long, prefix_chars long, middle_chars long").fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = None if unit is None else re.compile(unit)
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_DOCUMENTS):
                batch = whole.slice(at, BATCH_DOCUMENTS)
                ids, texts = (column.to_pylist() for column in batch.columns)
                made = zip(*(sample(doc_id, text, pattern, seed) for doc_id, text in zip(ids, texts)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(x, field.type) for x, field in zip(made, list(arrow)[1:]))],
                    schema=arrow)

    return rows.mapInArrow(run, schema)


def restored(text: Column, form: Column) -> Column:
    """The document's own text, from a sample and its form."""
    def part(after: str, before: str) -> Column:
        return F.split_part(F.split_part(text, F.lit(after), F.lit(2)), F.lit(before), F.lit(1))

    middle = F.split_part(text, F.lit(MIDDLE), F.lit(2))
    return (F.when(form == "psm", F.concat(part(PREFIX, SUFFIX), middle, part(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(part(PREFIX, MIDDLE), middle, part(SUFFIX, PREFIX))).otherwise(text))
