"""SimHash window fingerprints and multi-index hashing, implemented as DataFrame expressions.

Large expressions are written as SQL strings. With the Column API, each of their hundreds of nodes
would take several JVM calls, adding seconds of overhead.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_BLOCKS = 4
_BLOCK_BITS = 64 // NUM_BLOCKS


def fingerprint_windows(windows: DataFrame, largest: int) -> DataFrame:
    """Replace ``hashes`` with the SimHash ``fingerprint`` of ``hashes[start : start + size]``.

    Each of the 64 bits is a majority vote over the window, so ``size`` must be odd. It must not
    exceed ``largest``. A tree of bitwise full adders counts all 64 bit positions in parallel. The
    tree has ``2**n - 1`` inputs, so its final carry is the majority. Unused inputs are padded with
    equal numbers of zeros and ones. All other columns must be integers.
    """
    passthrough_cols = [name for name in windows.columns if name != "hashes"]
    num_inputs = 2 ** largest.bit_length() - 1
    padding = ", ".join(f"{-(i % 2)}L" for i in range(num_inputs))
    padded = f"concat(slice(hashes, start + 1, size), array({padding}))"
    df = windows.selectExpr(*passthrough_cols, f"{padded} AS votes")
    votes = [f"coalesce(get(votes, {i}), 0L)" for i in range(num_inputs)]
    by_weight = [votes] + [[] for _ in range(largest.bit_length() - 1)]
    while not by_weight[-1]:
        # Every adder references its inputs twice, so alias each layer before the next one uses it.
        names = [
            [f"v{w}_{n}" for n in range(len(exprs))]
            for w, exprs in enumerate(by_weight)
        ]
        aliased = (
            f"{vote} AS {name}"
            for pair in zip(by_weight, names)
            for vote, name in zip(*pair)
        )
        df = df.selectExpr(
            *(f"{_force_codegen_split(name)} AS {name}" for name in passthrough_cols),
            *aliased,
        )
        by_weight = _carry_save_add(names)
    return df.selectExpr(*passthrough_cols, f"{by_weight[-1][0]} AS fingerprint")


def join_within_hamming_radius(
    windows: DataFrame, stored: DataFrame, radius: int, widen_stored: bool
) -> DataFrame:
    """Join windows to ``stored`` fingerprints of the same size within Hamming distance ``radius``.

    Both inputs need ``size`` and ``fingerprint`` columns. The matched fingerprint is returned as
    ``wanted``, and a pair appears once per matching block. The index of ``stored`` is broadcast, so
    the caller must limit its size. It has ``NUM_BLOCKS`` entries per fingerprint, and each window
    probes ``count_probes(radius)`` keys; ``widen_stored`` swaps these two counts.
    """
    if widen_stored:
        probes = _with_exact_blocks(windows)
        entries = _with_probe_blocks(stored, radius)
    else:
        probes = _with_probe_blocks(windows, radius)
        entries = _with_exact_blocks(stored)
    index = entries.groupBy("block").agg(F.collect_list("fingerprint").alias("bucket"))
    return (
        probes.join(F.broadcast(index), "block")
        .select(*windows.columns, F.explode("bucket").alias("wanted"))
        .filter(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("wanted"))) <= radius)
    )


def count_probes(radius: int) -> int:
    """Return the number of probe keys needed to find every fingerprint within ``radius`` bits."""
    return len(_bit_flip_masks(radius))


def _with_exact_blocks(df: DataFrame) -> DataFrame:
    """Explode into one row per 16-bit ``block``, keyed by its value, position and window size."""
    return _with_blocks(
        df, [block_index << _BLOCK_BITS for block_index in range(NUM_BLOCKS)]
    )


def _with_probe_blocks(df: DataFrame, radius: int) -> DataFrame:
    """Explode into the ``block`` keys needed to match every fingerprint within ``radius`` bits.

    A budget of ``radius + 1`` bits is split across the blocks. By the pigeonhole principle, a match
    has at least one block that differs in fewer bits than its budget (Norouzi et al., 2012).
    """
    return _with_blocks(df, _bit_flip_masks(radius))


def _bit_flip_masks(radius: int) -> list[int]:
    """Return all XOR masks with fewer bits than a block's budget, prefixed with the block index."""
    return [
        block_index << _BLOCK_BITS | sum(1 << bit for bit in bits)
        for block_index in range(NUM_BLOCKS)
        for num_flips in range((radius + NUM_BLOCKS - block_index) // NUM_BLOCKS)
        for bits in combinations(range(_BLOCK_BITS), num_flips)
    ]


def _with_blocks(df: DataFrame, masks: list[int]) -> DataFrame:
    shift = F.shiftright("flip", _BLOCK_BITS) * _BLOCK_BITS
    bits = F.call_function("shiftright", "fingerprint", shift).bitwiseAND(
        2**_BLOCK_BITS - 1
    )
    size_prefix = F.shiftleft(F.col("size").cast("bigint"), _BLOCK_BITS + 2)
    block_key = size_prefix.bitwiseOR(bits).bitwiseXOR(F.col("flip")).alias("block")
    exploded_masks = F.expr(f"explode(array({', '.join(map(str, masks))}))")
    return df.withColumn("flip", exploded_masks).select(*df.columns, block_key)


def _carry_save_add(by_weight: list[list[str]]) -> list[list[str]]:
    """Reduce every three equal-weight operands to a sum of that weight and a carry of the next."""
    next_layer: list[list[str]] = [[] for _ in by_weight]
    for weight, operands in enumerate(by_weight):
        num_grouped = len(operands) - len(operands) % 3
        for a, b, c in zip(*(operands[offset:num_grouped:3] for offset in range(3))):
            next_layer[weight].append(f"({a} ^ {b}) ^ {c}")
            next_layer[weight + 1].append(f"({a} & {b}) | (({a} ^ {b}) & {c})")
        next_layer[weight] += map(_force_codegen_split, operands[num_grouped:])
    return next_layer


def _force_codegen_split(number: str) -> str:
    """Return a no-op expression that references ``number`` twice.

    Spark generates a separate method for a projection only if it references all its inputs twice.
    As a single method, the adder tree would be too large to JIT-compile and would be interpreted.
    """
    return f"{number} | {number}"
