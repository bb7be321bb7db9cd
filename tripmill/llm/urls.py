"""Filter URLs against allowlists and blocklists of any size, stored as sorted arrays of digests.

A rule is a host and a path prefix, such as ``example.com/en/``. Spark sorts the rules by their
64-bit xxHash and writes them as Arrow files. Each executor fetches the files once and its workers
memory-map them, so they share one copy and load only the pages they access. Each candidate rule for
a URL is looked up by binary search. The full rule text is stored with its digest and also compared,
so hash collisions never affect the result.
"""

import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_set,
    concat,
    count,
    pmod,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
    xxhash64,
)

from tripmill.errors import ConfigurationError, MissingInputError
from tripmill.llm.batches import map_slices, find_run_starts
from tripmill.llm.frames import sanitize_text, with_struct_fields
from tripmill.sources.files import Folder
from tripmill.sources.workspace import output_folder

ALLOW, BLOCK = "allow", "block"
MAX_INDEX_BYTES = 16 * 2**30

_MANIFEST = "manifest.json"
_SPARK_XXHASH_SEED = 42
_URL = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def build_rule_index(
    rules: DataFrame, folder: str | None = None, *, rules_per_file: int = 2**21
) -> str:
    """Index (``host``, ``path``, ``verdict``) rules in a new shared folder and return its path.

    A verdict is ``allow`` or ``block``. Any other value, including null, is treated as ``block``, as
    are conflicting verdicts for one rule. A null path is treated as empty, and a non-empty path gets
    a leading slash if it lacks one. Rules without a host are dropped.
    """
    index = Folder(rules.sparkSession, output_folder(rules.sparkSession, folder))
    if index.exists(_MANIFEST):
        raise ConfigurationError(f"{index.path} already holds an index")
    path = regexp_replace(sanitize_text("path"), "^(?=[^/])", "/")
    deduplicated_df = (
        rules.filter(sanitize_text("host") != "")
        .groupBy(concat(_lower(sanitize_text("host")), path).alias("rule"))
        .agg(bool_and(col("verdict").eqNullSafe(ALLOW)).alias("allows"))
    )
    host = substring_index("rule", "/", 1)
    num_rules, max_host_length, path_lengths = deduplicated_df.agg(
        count("*"),
        F.max(F.length(host)),
        collect_set(F.length("rule") - F.length(host)),
    ).first()
    num_shards = max(1, -(-num_rules // rules_per_file))
    uri = index.path

    def write_shard(entries: pa.Table) -> pa.Table:
        # Each task attempt uses a unique file name, and the manifest lists only completed files.
        name = f"rules-{uuid.uuid4().hex}.arrow"
        sorted_rules = entries.drop_columns("shard").sort_by("digest").combine_chunks()
        filesystem, directory = FileSystem.from_uri(
            quote(uri, safe=":/@") if ":" in uri else uri
        )
        filesystem.create_dir(directory)
        with filesystem.open_output_stream(f"{directory}/{name}") as sink:
            with pa.ipc.new_file(sink, sorted_rules.schema) as writer:
                writer.write_table(sorted_rules)
        return pa.table({"shard": entries["shard"][:1], "name": [name]})

    files_df = (
        deduplicated_df.withColumn("digest", xxhash64("rule"))
        .withColumn("shard", pmod("digest", num_shards))
        .groupBy("shard")
        .applyInArrow(write_shard, "shard bigint, name string")
    )
    file_by_shard = dict(files_df.collect())
    manifest = {
        "files": [file_by_shard.get(shard) for shard in range(num_shards)],
        "longest_host": max_host_length or 0,
        "path_lengths": sorted(path_lengths),
    }
    index.create_json(_MANIFEST, manifest)
    return index.path


def filter_urls(
    pages: DataFrame, index_folder: str, *, otherwise: str = ALLOW, url: str = "url"
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best-matching ``rule`` and ``verdict``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path extends from there to the next ``?`` or ``#``. Both are empty if the URL is null or has
    no ``://``. A rule matches its host and all subdomains when its path is a prefix of the URL's.
    The longest rule takes precedence, with ties broken by the longer host. If no rule matches, the
    rule is null and the verdict is ``otherwise``.

    All rows are preserved, including duplicates, with no shuffle. The new columns replace any of
    the same name. An index above `MAX_INDEX_BYTES` is rejected, as each executor keeps a copy.
    """
    index = Folder(pages.sparkSession, index_folder)
    if not index.exists(_MANIFEST):
        raise MissingInputError(f"{index.path} holds no index of URL rules")
    manifest = index.read_json(_MANIFEST)
    if sum(index.size(name) for name in manifest["files"] if name) > MAX_INDEX_BYTES:
        raise ConfigurationError(
            f"{index.path} is too large to be copied to every executor"
        )
    for name in filter(None, manifest["files"]):
        pages.sparkSession.sparkContext.addFile(index.child(name))

    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.StructArray:
        limits = manifest["longest_host"], manifest["path_lengths"]
        url_parts = zip(hosts.to_pylist(), paths.to_pylist(), strict=True)
        rules_per_url = [
            sorted(_generate_candidate_rules(*parts, *limits), key=len, reverse=True)
            for parts in url_parts
        ]
        rule_lists = pa.array(rules_per_url, pa.list_(pa.string()))
        candidates = rule_lists.flatten()
        url_indices = rule_lists.value_parent_indices().to_numpy()
        is_match, is_allowed = _look_up_rules(candidates, manifest["files"])
        hits = np.flatnonzero(is_match)
        first_hits = hits[find_run_starts(url_indices[hits])]
        best_matches = np.full(len(hosts), -1)
        best_matches[url_indices[first_hits]] = first_hits
        indices = pa.array(best_matches, mask=best_matches < 0)
        verdicts = pc.if_else(
            pa.array(is_allowed).take(indices), ALLOW, BLOCK
        ).fill_null(otherwise)
        return pa.StructArray.from_arrays(
            [candidates.take(indices), verdicts], ["rule", "verdict"]
        )

    host, path = (regexp_extract(sanitize_text(url), _URL, group) for group in (1, 2))
    parsed_df = pages.withColumns({"host": _lower(host), "path": path})
    verdict = map_slices(
        match_rules, "rule string, verdict string", col("host"), col("path")
    )
    return with_struct_fields(parsed_df, verdict)


def find_rules(
    shard: pa.RecordBatch, digests: np.ndarray, candidates: pa.Array
) -> np.ndarray:
    """Return each candidate's row in a sorted shard, or -1, checking all rows with its digest."""
    keys = shard["digest"].to_numpy()
    rows = np.full(len(digests), -1)
    pending = np.arange(len(digests))
    positions = np.searchsorted(keys, digests)
    while len(pending):
        same_key = (positions < len(keys)) & (
            keys.take(positions, mode="clip") == digests[pending]
        )
        pending = pending[same_key]
        positions = positions[same_key]
        same_text = pc.equal(shard["rule"].take(positions), candidates.take(pending))
        is_match = same_text.to_numpy(zero_copy_only=False)
        rows[pending[is_match]] = positions[is_match]
        pending = pending[~is_match]
        positions = positions[~is_match] + 1
    return rows


def _lower(host: Column) -> Column:
    return translate(host, _UPPER, _LOWER)


def _generate_candidate_rules(
    host: str, path: str, max_host_length: int, path_lengths: Sequence[int]
) -> Iterator[str]:
    """Yield candidate rules limited to the index's host and path lengths, longest host first."""
    prefixes = [path[:length] for length in path_lengths if length <= len(path)]
    if len(host) > max_host_length:
        host = host[-max_host_length - 1 :].partition(".")[2]
    while host:
        yield from (host + prefix for prefix in prefixes)
        host = host.partition(".")[2]


def _look_up_rules(
    candidates: pa.Array, files: Sequence[str | None]
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for which candidates are in the index and which are allow rules."""
    encoded_rules = candidates.cast(pa.binary()).to_pylist()
    hashes = (
        xxhash.xxh64_intdigest(rule, _SPARK_XXHASH_SEED) for rule in encoded_rules
    )
    digests = np.fromiter(hashes, np.uint64).view(np.int64)
    is_match, is_allowed = np.zeros((2, len(candidates)), bool)
    for shard_id, name in enumerate(files):
        indices = np.flatnonzero(digests % len(files) == shard_id)
        if name and len(indices):
            with pa.memory_map(SparkFiles.get(name)) as mapped_file:
                shard = pa.ipc.open_file(mapped_file).get_batch(0)
                rows = find_rules(shard, digests[indices], candidates.take(indices))
                hits = indices[rows >= 0]
                is_match[hits], is_allowed[hits] = True, shard["allows"].take(
                    rows[rows >= 0]
                )
    return is_match, is_allowed
