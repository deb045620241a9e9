"""SQL expressions over the `flag`, `pos`, `cigar` and `tags` columns of alignment records."""

# SAM flag bits.
PAIRED = 1
PROPER_PAIR = 2
UNMAPPED = 4
MATE_UNMAPPED = 8
REVERSE = 16
MATE_REVERSE = 32
FIRST_MATE = 64
SECOND_MATE = 128
SECONDARY = 256
FAILED_QC = 512
DUPLICATE = 1024
SUPPLEMENTARY = 2048


def any_flag_set(mask: int) -> str:
    """Build a predicate that is true if `flag` has any bit of `mask` set."""
    return f"((flag & {mask}) != 0)"


def no_flags_set(mask: int) -> str:
    """Build a predicate that is true if `flag` has no bit of `mask` set."""
    return f"((flag & {mask}) = 0)"


IS_PRIMARY_MAPPED = no_flags_set(UNMAPPED | SECONDARY)
IS_REPRESENTATIVE_ALIGNMENT = no_flags_set(UNMAPPED | SECONDARY | SUPPLEMENTARY)
IS_REVERSE = any_flag_set(REVERSE)
IS_SECOND_MATE = any_flag_set(SECOND_MATE)
IS_MULTI_MAPPED = "coalesce(tags.nh > 1, false)"
FRAGMENT_STRAND = f"IF({IS_REVERSE} = {IS_SECOND_MATE}, '+', '-')"

# Fast path: most records are a single gapless match, such as 101M, and skip iterating over the CIGAR operations.
_IS_GAPLESS = r"cigar RLIKE r'\A[0-9]+M\z'"
_GAPLESS_LENGTH = "CAST(substring_index(cigar, 'M', 1) AS BIGINT)"


def _sum_cigar_lengths(op_pattern: str) -> str:
    return f"aggregate(regexp_extract_all(cigar, r'{op_pattern}'), 0L, (total, n) -> total + CAST(n AS BIGINT))"


def _reference_ranges(op_codes: str) -> str:
    """Build SQL for the reference intervals covered by the given CIGAR operations, in ascending order."""
    op_length = "CAST(left(step, length(step) - 1) AS BIGINT)"
    return f"""
        aggregate(
            regexp_extract_all(cigar, '([0-9]+[MDN=X])'),
            struct(pos AS next_pos, CAST(array() AS ARRAY<STRUCT<start_pos: BIGINT, end_pos: BIGINT>>) AS found),
            (walk, step) -> struct(
                walk.next_pos + {op_length} AS next_pos,
                IF(contains('{op_codes}', right(step, 1)),
                   walk.found || array(struct(walk.next_pos AS start_pos, walk.next_pos + {op_length} - 1 AS end_pos)),
                   walk.found) AS found),
            walk -> walk.found)"""


REFERENCE_OP_LENGTHS = f"""
    IF({_IS_GAPLESS}, array({_GAPLESS_LENGTH}), CAST(regexp_extract_all(cigar, '([0-9]+)[MDN=X]') AS ARRAY<BIGINT>))"""

# Requires REFERENCE_OP_LENGTHS as the column `steps`. One or two blocks are by far the most common and get a fast path.
ALIGNED_BLOCKS = f"""
    CASE WHEN size(steps) = 1 AND contains(cigar, 'M')
         THEN array(struct(pos AS start_pos, pos + steps[0] - 1 AS end_pos))
         WHEN size(steps) = 3 AND regexp_replace(cigar, '[^MDN=X]+', '') IN ('MNM', 'MDM')
         THEN array(struct(pos AS start_pos, pos + steps[0] - 1 AS end_pos),
                    struct(pos + steps[0] + steps[1] AS start_pos, pos + steps[0] + steps[1] + steps[2] - 1 AS end_pos))
         WHEN steps IS NOT NULL
         THEN {_reference_ranges('M=X')} END"""
INTRONS = _reference_ranges("N")
INTRON_COUNT = "(octet_length(cigar) - octet_length(replace(cigar, 'N')))"
ALIGNED_BASES = (
    f"IF({_IS_GAPLESS}, {_GAPLESS_LENGTH}, {_sum_cigar_lengths('([0-9]+)[M=X]')})"
)
LAST_POSITION = f"(pos - 1 + IF({_IS_GAPLESS}, {_GAPLESS_LENGTH}, {_sum_cigar_lengths('([0-9]+)[MDN=X]')}))"

_LEADING_CLIPS = _sum_cigar_lengths(r"\G([0-9]+)[SH]")
_TRAILING_CLIPS = _sum_cigar_lengths(r"([0-9]+)[SH](?=[0-9SH]*\z)")
_IS_CLIPPED = "(contains(cigar, 'S') OR contains(cigar, 'H'))"
UNCLIPPED_FIVE_PRIME = f"""
    IF({IS_REVERSE},
       {LAST_POSITION} + IF({_IS_CLIPPED}, {_TRAILING_CLIPS}, 0),
       pos - IF({_IS_CLIPPED}, {_LEADING_CLIPS}, 0))"""
