"""SQL expressions for bases packed into integers at two bits each. One XOR and one bit count compare a whole chunk.

A sequence is stored as two arrays of chunks: `codes`, and an `unknown` mask with the low bit set for every base that
isn't A, C, G or T. The first base of a chunk occupies the most significant bits.
"""

BASES_PER_CHUNK = 30


def low_bit_mask(n_bases: int | str = BASES_PER_CHUNK, start: int | str = 0) -> str:
    """Build a chunk mask with the low bit set for each of `n_bases` bases, beginning at base index `start`."""
    full_mask = f"{int('1' * BASES_PER_CHUNK, 4)}L"
    return f"shiftleft(shiftright({full_mask}, 2 * ({BASES_PER_CHUNK} - ({n_bases}))), 2 * ({BASES_PER_CHUNK} - ({n_bases}) - ({start})))"


def _pack_chunks(digits: str, pad_digit: int) -> str:
    chunk = f"bigint(conv(rpad(digits, {BASES_PER_CHUNK}, '{pad_digit}'), 4, 10))"
    return f"transform(regexp_extract_all({digits}, '.{{1,{BASES_PER_CHUNK}}}', 0), digits -> {chunk})"


def packed(bases: str) -> list[str]:
    """Pack an ACGTN sequence into the `codes` and `unknown` columns, padding the last chunk with unknown bases."""
    codes, unknown = (
        f"translate({bases}, 'ACGTN', '{digits}')" for digits in ("01230", "00001")
    )
    return [
        f"{_pack_chunks(codes, 0)} AS codes",
        f"{_pack_chunks(unknown, 1)} AS unknown",
    ]


def extract_window(chunks: str, offset: str, n_bases: int = BASES_PER_CHUNK) -> str:
    """Extract `n_bases` (at most one chunk) from `offset` >= -`BASES_PER_CHUNK`. Out-of-range bits are zero."""
    next_index = f"int(({offset} + {BASES_PER_CHUNK}) DIV {BASES_PER_CHUNK})"
    chunk_offset = f"int(({offset} + {BASES_PER_CHUNK}) % {BASES_PER_CHUNK})"
    head = f"shiftleft(nvl(get({chunks}, {next_index} - 1), 0), 2 * {chunk_offset}) & {4**BASES_PER_CHUNK - 1}L"
    tail = f"shiftright(nvl(get({chunks}, {next_index}), 0), 2 * ({BASES_PER_CHUNK} - {chunk_offset}))"
    return f"shiftright(({head}) | {tail}, {2 * (BASES_PER_CHUNK - n_bases)})"


def mismatches(
    left: str, right: str, compare_mask: str, unknown_mask: str = "0L"
) -> str:
    """Count the bases in the low-bit `compare_mask` that differ between two chunks or are set in `unknown_mask`."""
    return f"bit_count((({left} ^ {right}) | shiftright({left} ^ {right}, 1) | {unknown_mask}) & ({compare_mask}))"
