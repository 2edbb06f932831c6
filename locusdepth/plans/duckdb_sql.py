"""Independent DuckDB statements of what the jobs compute, used to test them.

Each constant is a complete query over views named after the tables
(``aligned_reads``, ``loci_lists``, ``vcf_lines``, ...). They use plain range
joins and direct formulas, with none of the binning or sweeps the Spark jobs
use, so agreement checks the distributed plans independently.
"""

from __future__ import annotations

TUMOR = "SMP-00-00000-T1"
NORMAL = "SMP-00-00000-N"


def _key(x: str) -> str:
    s = f"regexp_replace({x}, '^chr', '')"
    return f"(CASE WHEN {s} = 'M' THEN 'MT' ELSE {s} END)"


def _rank(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '([1-9]|1[0-9]|2[0-2])') THEN CAST({x} AS INTEGER)"
            f" WHEN {x} IN ('X', 'x') THEN 23 WHEN {x} IN ('Y', 'y') THEN 24"
            f" WHEN {x} = 'MT' THEN 25 END)")


def _span(cigar: str, ops: str) -> str:
    return (f"CAST(coalesce(list_sum(list_transform(regexp_extract_all({cigar}, '([0-9]+)[{ops}]', 1),"
            f" lambda x: CAST(x AS BIGINT))), 0) AS BIGINT)")


ITEM_RE = "^([^:]+):[ \t]*([0-9]+)-([0-9]+)$"

LOCI_ITEMS = f"""
loci_split AS (
  SELECT list_name, line_no,
         list_filter(list_transform(string_split(value, ','), lambda x: trim(x, ' ' || chr(9))),
                     lambda x: x <> '') AS l
  FROM loci_lists
), loci_items AS (
  SELECT list_name, line_no, unnest(l) AS text, CAST(generate_subscripts(l, 1) AS INTEGER) AS item_no
  FROM loci_split
), loci_valid AS (
  SELECT list_name, line_no, item_no,
         CASE WHEN NOT contains(text, ':') THEN text ELSE regexp_extract(text, '{ITEM_RE}', 1) END
           AS contig,
         CASE WHEN NOT contains(text, ':') THEN 0
              ELSE TRY_CAST(regexp_extract(text, '{ITEM_RE}', 2) AS BIGINT) END AS start_pos,
         CASE WHEN NOT contains(text, ':') THEN NULL
              ELSE TRY_CAST(regexp_extract(text, '{ITEM_RE}', 3) AS BIGINT) END AS end_pos
  FROM loci_items
  WHERE NOT contains(text, ':')
     OR (regexp_matches(text, '{ITEM_RE}')
         AND TRY_CAST(regexp_extract(text, '{ITEM_RE}', 2) AS BIGINT)
             <= TRY_CAST(regexp_extract(text, '{ITEM_RE}', 3) AS BIGINT))
)"""

CAPTURE_SITES = f"""
capture_iv AS (
  SELECT {_key('contig')} AS contig, start_pos, end_pos FROM loci_valid
  WHERE starts_with(list_name, 'capture_') AND end_pos IS NOT NULL
), capture_sites AS (
  SELECT DISTINCT contig, unnest(range(start_pos, end_pos)) AS pos FROM capture_iv
  WHERE end_pos > start_pos
)"""

READS = f"""
reads AS (
  SELECT sample_id, read_name, flag, contig AS raw_contig, {_key('contig')} AS contig, start_pos,
         start_pos + {_span('cigar', 'MDN=X')} AS end_pos, cigar, seq
  FROM aligned_reads
  WHERE (flag & 4) = 0 AND contig IS NOT NULL AND start_pos IS NOT NULL AND cigar IS NOT NULL
)"""

RECORDS = """
vcf_text AS (
  SELECT file_name, line_no, value, regexp_replace(value, '\\r$', '') AS text FROM vcf_lines
), vcf_records AS (
  SELECT file_name, line_no, string_split(text, chr(9)) AS f FROM vcf_text
  WHERE NOT starts_with(text, '#') AND text <> '' AND len(string_split(text, chr(9))) >= 8
), records AS (
  SELECT file_name, line_no, f[1] AS contig, TRY_CAST(f[2] AS BIGINT) - 1 AS start_pos,
         CASE WHEN f[3] <> '.' THEN f[3] END AS id, f[4] AS ref, f[5] AS alt_text,
         replace(f[8], chr(13), '') AS info,
         contains(value, 'INT') AS has_int
  FROM vcf_records JOIN vcf_text USING (file_name, line_no)
), alleles AS (
  SELECT file_name, line_no, contig, start_pos, start_pos + length(ref) AS end_pos, id, ref,
         unnest(string_split(alt_text, ',')) AS alt, info, has_int, alt_text
  FROM records
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip() for p in parts) + "\n"


def _depth_pair(tumor: str, normal: str, extra_filter: str = "") -> str:
    return f"""
pair_depth AS (
  SELECT s.contig, s.pos,
         count(*) FILTER (WHERE r.sample_id = '{tumor}') AS tumor_depth,
         count(*) FILTER (WHERE r.sample_id = '{normal}') AS normal_depth
  FROM capture_sites s JOIN reads r
    ON r.contig = s.contig AND s.pos >= r.start_pos AND s.pos < r.end_pos
  WHERE r.sample_id IN ('{tumor}', '{normal}') {extra_filter}
  GROUP BY s.contig, s.pos
)"""


def _log_r(t: str, n: str) -> str:
    return (f"CASE WHEN {n} = 0 THEN NULL WHEN {t} = 0 THEN CAST('-inf' AS DOUBLE)"
            f" ELSE log2({t} / {n}) END")


TUMOR_LOG_RATIOS = _with(LOCI_ITEMS, CAPTURE_SITES, READS, _depth_pair(TUMOR, NORMAL)) + f"""
SELECT contig, pos, {_log_r('tumor_depth', 'normal_depth')} AS log_r,
       CAST(tumor_depth AS BIGINT) AS tumor_depth, CAST(normal_depth AS BIGINT) AS normal_depth
FROM pair_depth
"""


def _pair_query(tumor: str, normal: str, ratio: str, extra_filter: str = "") -> str:
    return _with(LOCI_ITEMS, CAPTURE_SITES, READS, _depth_pair(tumor, normal, extra_filter)) + f"""
SELECT contig, pos, {ratio} AS log_r,
       CAST(tumor_depth AS BIGINT) AS tumor_depth, CAST(normal_depth AS BIGINT) AS normal_depth
FROM pair_depth
"""


_INT_RATIO = ("CASE WHEN normal_depth = 0 THEN NULL"
              " WHEN floor(tumor_depth / normal_depth) = 0 THEN CAST('-inf' AS DOUBLE)"
              " ELSE log2(floor(tumor_depth / normal_depth)) END")

LOG_RATIOS_INTEGER_RATIO = _pair_query(TUMOR, NORMAL, _INT_RATIO)

FILTERED_LOG_RATIOS = _pair_query(TUMOR, NORMAL, _log_r("tumor_depth", "normal_depth"),
                                  "AND (r.flag & 3840) = 0")

LOG_RATIOS_AS_SHIPPED = _with(LOCI_ITEMS, CAPTURE_SITES, READS) + f"""
, d AS (
  SELECT s.contig, s.pos, count(*) AS depth
  FROM capture_sites s JOIN reads r
    ON r.contig = s.contig AND s.pos >= r.start_pos AND s.pos < r.end_pos
  WHERE r.sample_id = '{TUMOR}'
  GROUP BY s.contig, s.pos
)
SELECT contig, pos, 0.0 AS log_r, CAST(depth AS BIGINT) AS tumor_depth,
       CAST(depth AS BIGINT) AS normal_depth
FROM d
"""

NORMAL_LOG_RATIOS = _with(LOCI_ITEMS, CAPTURE_SITES, READS, _depth_pair(TUMOR, NORMAL)) + """
SELECT contig, pos, 0.0 AS log_r FROM pair_depth
"""

CATALOGUE_SITES_CTE = f"""
cat_sites AS (
  SELECT DISTINCT {_key('contig')} AS contig, unnest(range(start_pos, end_pos)) AS pos
  FROM alleles WHERE NOT has_int AND end_pos > start_pos
)"""

CATALOGUE_SITES = _with(RECORDS, CATALOGUE_SITES_CTE) + """
SELECT contig, pos FROM cat_sites
"""

KNOWN_SITE_LOG_RATIOS = _with(LOCI_ITEMS, CAPTURE_SITES, READS, _depth_pair(TUMOR, NORMAL),
                              RECORDS, CATALOGUE_SITES_CTE) + f"""
SELECT p.contig, p.pos,
       CASE WHEN c.pos IS NULL THEN 0.0 ELSE {_log_r('tumor_depth', 'normal_depth')} END AS log_r,
       CAST(CASE WHEN c.pos IS NULL THEN 0 ELSE tumor_depth END AS BIGINT) AS tumor_depth,
       CAST(CASE WHEN c.pos IS NULL THEN 0 ELSE normal_depth END AS BIGINT) AS normal_depth,
       c.pos IS NOT NULL AS on_snp
FROM pair_depth p LEFT JOIN cat_sites c ON c.contig = p.contig AND c.pos = p.pos
"""

MASKED_DEPTH = _with(LOCI_ITEMS, CAPTURE_SITES, READS, RECORDS, CATALOGUE_SITES_CTE) + f"""
, d AS (
  SELECT s.contig, s.pos, count(*) AS depth
  FROM capture_sites s JOIN reads r
    ON r.contig = s.contig AND s.pos >= r.start_pos AND s.pos < r.end_pos
  WHERE r.sample_id = '{TUMOR}'
  GROUP BY s.contig, s.pos
)
SELECT d.contig, d.pos, CAST(CASE WHEN c.pos IS NULL THEN 0 ELSE depth END AS BIGINT) AS depth
FROM d LEFT JOIN cat_sites c ON c.contig = d.contig AND c.pos = d.pos
"""

DEPTH_TRACKS = _with(LOCI_ITEMS, CAPTURE_SITES, READS, _depth_pair(TUMOR, NORMAL)) + f"""
SELECT 'tumor_logR' AS track, contig, pos, {_log_r('tumor_depth', 'normal_depth')} AS value
FROM pair_depth
UNION ALL SELECT 'tumor_readDepth', contig, pos, CAST(tumor_depth AS DOUBLE) FROM pair_depth
UNION ALL SELECT 'normal_readDepth', contig, pos, CAST(normal_depth AS DOUBLE) FROM pair_depth
"""

SITE_DEPTH = _with(LOCI_ITEMS, CAPTURE_SITES, READS) + """
SELECT r.sample_id, s.contig, s.pos, CAST(count(*) AS BIGINT) AS depth
FROM capture_sites s JOIN reads r
  ON r.contig = s.contig AND s.pos >= r.start_pos AND s.pos < r.end_pos
GROUP BY r.sample_id, s.contig, s.pos
"""

STREAMING_SITE_DEPTH = SITE_DEPTH

PILEUP = _with(LOCI_ITEMS, CAPTURE_SITES, READS) + """
SELECT r.sample_id, r.read_name, r.flag, r.start_pos AS read_start, s.contig, s.pos
FROM capture_sites s JOIN reads r
  ON r.contig = s.contig AND s.pos >= r.start_pos AND s.pos < r.end_pos
"""

READS_RAW_CONTIG = f"""
reads_raw AS (
  SELECT sample_id, contig, start_pos, start_pos + {_span('cigar', 'MDN=X')} AS end_pos
  FROM aligned_reads
  WHERE (flag & 4) = 0 AND contig IS NOT NULL AND start_pos IS NOT NULL AND cigar IS NOT NULL
), base_depth AS (
  SELECT sample_id, contig, pos, count(*) AS depth
  FROM (SELECT sample_id, contig, unnest(range(start_pos, end_pos)) AS pos FROM reads_raw
        WHERE end_pos > start_pos)
  GROUP BY sample_id, contig, pos
)"""

COVERAGE_RUNS = _with(READS_RAW_CONTIG) + """
, marked AS (
  SELECT *, CASE WHEN lag(pos) OVER w = pos - 1 AND lag(depth) OVER w = depth THEN 0 ELSE 1 END
         AS brk
  FROM base_depth WINDOW w AS (PARTITION BY sample_id, contig ORDER BY pos)
), grouped AS (
  SELECT *, sum(brk) OVER (PARTITION BY sample_id, contig ORDER BY pos) AS run FROM marked
)
SELECT sample_id, contig, min(pos) AS start_pos, max(pos) + 1 AS end_pos,
       CAST(any_value(depth) AS BIGINT) AS depth
FROM grouped GROUP BY sample_id, contig, run
"""

APPROX_COVERED_BASES = _with(READS_RAW_CONTIG) + """
SELECT sample_id, CAST(count(*) AS BIGINT) AS covered_bases FROM base_depth GROUP BY sample_id
"""

BLOCKS = f"""
read_ops AS (
  SELECT rid, sample_id, contig, start_pos, seq, unnest(ls) AS len_s, unnest(os) AS op,
         generate_subscripts(ls, 1) AS k
  FROM (SELECT row_number() OVER () AS rid, *,
               regexp_extract_all(cigar, '([0-9]+)[MIDNSHP=X]', 1) AS ls,
               regexp_extract_all(cigar, '[0-9]+([MIDNSHP=X])', 1) AS os FROM reads)
), blocks AS (
  SELECT rid, sample_id, contig, seq, op, CAST(len_s AS BIGINT) AS len,
         start_pos + coalesce(sum(CASE WHEN op IN ('M','D','N','=','X') THEN CAST(len_s AS BIGINT)
                                  ELSE 0 END) OVER w, 0) AS b_start,
         coalesce(sum(CASE WHEN op IN ('M','I','S','=','X') THEN CAST(len_s AS BIGINT) ELSE 0 END)
                  OVER w, 0) AS read_off
  FROM read_ops
  WINDOW w AS (PARTITION BY rid ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)"""


def _site_bases(site_cte: str) -> str:
    return f"""
site_bases AS (
  SELECT b.sample_id, s.*, b.op, b.rid,
         CASE WHEN b.op IN ('M', '=', 'X')
              THEN upper(substr(b.seq, CAST(b.read_off + s.pos - b.b_start + 1 AS INTEGER), 1))
         END AS base0
  FROM {site_cte} s JOIN blocks b
    ON b.contig = s.contig AND s.pos >= b.b_start AND s.pos < b.b_start + b.len
  WHERE b.op IN ('M', 'D', 'N', '=', 'X')
), site_base AS (
  SELECT *, CASE WHEN length(base0) = 1 AND base0 <> '*' THEN base0 END AS base FROM site_bases
)"""


PILEUP_BASE_COUNTS = _with(LOCI_ITEMS, CAPTURE_SITES, READS, BLOCKS,
                           _site_bases("capture_sites")) + """
, c AS (
  SELECT sample_id, contig, pos,
         count(*) FILTER (WHERE base = 'A') AS a, count(*) FILTER (WHERE base = 'C') AS c,
         count(*) FILTER (WHERE base = 'G') AS g, count(*) FILTER (WHERE base = 'T') AS t,
         count(*) FILTER (WHERE base = 'N') AS n, count(*) FILTER (WHERE op = 'D') AS del
  FROM site_base GROUP BY sample_id, contig, pos
)
SELECT sample_id, contig, pos, CAST(a AS BIGINT) AS a, CAST(c AS BIGINT) AS c,
       CAST(g AS BIGINT) AS g, CAST(t AS BIGINT) AS t, CAST(n AS BIGINT) AS n,
       CAST(del AS BIGINT) AS del
FROM c WHERE a + c + g + t + n + del > 0
"""

SNV = f"""
snv AS (
  SELECT file_name, line_no, {_key('contig')} AS contig, start_pos AS pos, ref, alt_text AS alt
  FROM records
  WHERE NOT has_int AND length(ref) = 1
    AND list_bool_and(list_transform(string_split(alt_text, ','), lambda x: length(x) = 1))
), snv_alleles AS (SELECT DISTINCT contig, pos, ref, alt FROM snv)"""


def _baf_query(sample_filter: str) -> str:
    return _with(READS, BLOCKS, RECORDS, SNV, _site_bases("snv_alleles")) + f"""
, c AS (
  SELECT sample_id, contig, pos, ref, alt,
         count(*) FILTER (WHERE base IS NOT NULL) AS bases,
         count(*) FILTER (WHERE base = upper(ref)) AS ref_count,
         count(*) FILTER (WHERE list_contains(string_split(upper(alt), ','), base)) AS alt_count
  FROM site_base WHERE {sample_filter} GROUP BY sample_id, contig, pos, ref, alt
)
SELECT sample_id, contig, pos, ref, alt, CAST(ref_count AS BIGINT) AS ref_count,
       CAST(alt_count AS BIGINT) AS alt_count,
       CASE WHEN ref_count + alt_count > 0 THEN alt_count / (ref_count + alt_count) END AS baf
FROM c WHERE bases > 0
"""


ALLELE_FREQUENCY = _baf_query(f"sample_id IN ('{TUMOR}', '{NORMAL}')")
COHORT_ALLELE_FREQUENCY = _baf_query("true")

COPY_NUMBER_INPUTS = _with(READS, BLOCKS, RECORDS, SNV) + """
, first_allele AS (
  SELECT contig, pos, arg_min(ref, (file_name, line_no)) AS ref,
         arg_min(alt, (file_name, line_no)) AS alt
  FROM snv GROUP BY contig, pos
),""" + _site_bases("first_allele").strip() + f"""
, c AS (
  SELECT contig, pos,
    count(*) FILTER (WHERE sample_id = '{TUMOR}') AS td,
    count(*) FILTER (WHERE sample_id = '{NORMAL}') AS nd,
    count(*) FILTER (WHERE sample_id = '{TUMOR}' AND base = upper(ref)) AS tr,
    count(*) FILTER (WHERE sample_id = '{TUMOR}'
                     AND list_contains(string_split(upper(alt), ','), base)) AS ta,
    count(*) FILTER (WHERE sample_id = '{NORMAL}' AND base = upper(ref)) AS nr,
    count(*) FILTER (WHERE sample_id = '{NORMAL}'
                     AND list_contains(string_split(upper(alt), ','), base)) AS na
  FROM site_base WHERE sample_id IN ('{TUMOR}', '{NORMAL}') GROUP BY contig, pos
)
SELECT contig, pos, {_log_r('td', 'nd')} AS tumor_log_r, 0.0 AS normal_log_r,
       CASE WHEN tr + ta > 0 THEN ta / (tr + ta) END AS tumor_baf,
       CASE WHEN nr + na > 0 THEN na / (nr + na) END AS normal_baf
FROM c WHERE td + nd > 0
"""

PAIRS = """
kinds AS (
  SELECT patient_id, sample_id,
         lower(regexp_replace(kind, '^\\s+|\\s+$', '', 'g')) AS k FROM specimens
), pairs AS (
  SELECT t.patient_id, t.sample_id AS tumor_sample_id, min(n.sample_id) AS normal_sample_id
  FROM kinds t LEFT JOIN kinds n ON n.patient_id = t.patient_id AND n.k = 'normal'
  WHERE t.k = 'tumor' GROUP BY t.patient_id, t.sample_id
)"""

TUMOR_NORMAL_PAIRS = _with(PAIRS) + """
SELECT patient_id, tumor_sample_id, normal_sample_id FROM pairs
"""

COHORT_LOG_RATIOS = _with(LOCI_ITEMS, CAPTURE_SITES, READS, PAIRS) + f"""
, sd AS (
  SELECT r.sample_id, s.contig, s.pos, count(*) AS depth
  FROM capture_sites s JOIN reads r
    ON r.contig = s.contig AND s.pos >= r.start_pos AND s.pos < r.end_pos
  GROUP BY r.sample_id, s.contig, s.pos
), pd AS (
  SELECT p.tumor_sample_id, p.normal_sample_id, sd.contig, sd.pos,
         sum(CASE WHEN sd.sample_id = p.tumor_sample_id THEN depth ELSE 0 END) AS tumor_depth,
         sum(CASE WHEN sd.sample_id = p.normal_sample_id THEN depth ELSE 0 END) AS normal_depth
  FROM pairs p JOIN sd ON sd.sample_id IN (p.tumor_sample_id, p.normal_sample_id)
  WHERE p.normal_sample_id IS NOT NULL
  GROUP BY p.tumor_sample_id, p.normal_sample_id, sd.contig, sd.pos
)
SELECT tumor_sample_id, normal_sample_id, contig, pos,
       {_log_r('tumor_depth', 'normal_depth')} AS log_r,
       CAST(tumor_depth AS BIGINT) AS tumor_depth, CAST(normal_depth AS BIGINT) AS normal_depth
FROM pd
"""

READ_FLAG_SUMMARY = """
WITH c AS (
  SELECT sample_id, count(*) AS rows,
         count(*) FILTER (WHERE (flag & 4) <> 0) AS unmapped,
         count(*) FILTER (WHERE (flag & 256) <> 0) AS secondary,
         count(*) FILTER (WHERE (flag & 512) <> 0) AS qc_fail,
         count(*) FILTER (WHERE (flag & 1024) <> 0) AS duplicate,
         count(*) FILTER (WHERE (flag & 2048) <> 0) AS supplementary
  FROM aligned_reads GROUP BY sample_id
), d AS (
  SELECT sample_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM aligned_reads)
  GROUP BY sample_id
)
SELECT c.sample_id, CAST(rows AS BIGINT) AS rows, CAST(unmapped AS BIGINT) AS unmapped,
       CAST(secondary AS BIGINT) AS secondary, CAST(qc_fail AS BIGINT) AS qc_fail,
       CAST(duplicate AS BIGINT) AS duplicate, CAST(supplementary AS BIGINT) AS supplementary,
       CAST(rows - distinct_rows AS BIGINT) AS repeated
FROM c JOIN d USING (sample_id)
"""

READ_LOCI = _with(LOCI_ITEMS) + """
SELECT list_name, line_no, item_no, contig, start_pos, end_pos FROM loci_valid
"""

RESOLVED = f"""
dict AS (SELECT {_key('contig')} AS key, contig AS dict_contig, contig_length FROM contigs),
resolved AS (
  SELECT list_name, line_no, item_no, dict_contig AS contig, start_pos,
         coalesce(end_pos, contig_length) AS end_pos
  FROM loci_valid v JOIN dict d ON d.key = {_key('v.contig')}
  WHERE coalesce(end_pos, contig_length) <= contig_length
)"""

RESOLVE_LOCI = _with(LOCI_ITEMS, RESOLVED) + """
SELECT list_name, line_no, item_no, contig, start_pos, end_pos FROM resolved
"""

EXPAND_LOCI = _with(LOCI_ITEMS, RESOLVED) + """
SELECT DISTINCT list_name, contig, unnest(range(start_pos, end_pos)) AS pos
FROM resolved WHERE end_pos > start_pos
"""

MERGE_LOCI = _with(LOCI_ITEMS, RESOLVED) + """
, iv AS (SELECT list_name, contig, start_pos, end_pos FROM resolved WHERE end_pos > start_pos)
, marked AS (
  SELECT *, CASE WHEN start_pos <= max(end_pos) OVER (PARTITION BY list_name, contig
                     ORDER BY start_pos, end_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            THEN 0 ELSE 1 END AS brk
  FROM iv
), grouped AS (
  SELECT *, sum(brk) OVER (PARTITION BY list_name, contig ORDER BY start_pos, end_pos
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
  FROM marked
)
SELECT list_name, contig, min(start_pos) AS start_pos, max(end_pos) AS end_pos
FROM grouped GROUP BY list_name, contig, g
"""

READ_VARIANTS = _with(RECORDS) + """
SELECT file_name, line_no, contig, start_pos, end_pos, id, ref, alt, info FROM alleles
"""

LOCI_FROM_VCF = _with(RECORDS) + """
SELECT file_name, line_no, alt, contig, start_pos, end_pos FROM alleles WHERE NOT has_int
"""

INCREMENTAL_LOCI_FROM_VCF = LOCI_FROM_VCF

LOCI_FROM_VCF_FLAG = _with(RECORDS) + """
SELECT file_name, line_no, alt, contig, start_pos, end_pos FROM alleles
WHERE NOT list_contains(string_split(info, ';'), 'INT')
"""

LOCI_LABELS = _with(RECORDS) + """
SELECT file_name, line_no, alt,
       contig || ':' || CAST(start_pos AS VARCHAR) || '-' || CAST(end_pos AS VARCHAR) || ',' AS line
FROM alleles WHERE NOT has_int
"""

DROP_INTRONIC = """
WITH x AS (SELECT 1)
SELECT file_name, line_no, value FROM vcf_lines WHERE NOT contains(value, 'INT')
"""

DROP_INTRONIC_FLAG = """
WITH t AS (
  SELECT *, regexp_replace(value, '\\r$', '') AS text FROM vcf_lines
)
SELECT file_name, line_no, value FROM t
WHERE starts_with(text, '#') OR text = '' OR len(string_split(text, chr(9))) < 8
   OR NOT list_contains(string_split(replace(string_split(text, chr(9))[8], chr(13), ''), ';'),
                        'INT')
"""

CONTIG_DICTIONARY = f"""
WITH k AS (SELECT contig, contig_length, {_key('contig')} AS contig_key FROM contigs)
SELECT contig, contig_length, contig_key, {_rank('contig_key')} AS rank FROM k
"""

REFERENCE_COMPOSITION = """
WITH c AS (SELECT DISTINCT contig, start_pos, bases FROM ref_chunks)
SELECT contig, CAST(count(*) AS BIGINT) AS chunks, CAST(sum(length(bases)) AS BIGINT) AS bases,
       CAST(sum(length(bases) - length(regexp_replace(bases, '[a-z]', '', 'g'))) AS BIGINT)
         AS masked,
       CAST(sum(length(bases) - length(regexp_replace(bases, '[Nn]', '', 'g'))) AS BIGINT)
         AS unknown
FROM c GROUP BY contig
"""

CHUNKS = f"""
chunks AS (
  SELECT DISTINCT {_key('contig')} AS contig, start_pos AS c_start,
         start_pos + length(bases) AS c_end, bases FROM ref_chunks
)"""

REFERENCE_BASES = _with(LOCI_ITEMS, CAPTURE_SITES, CHUNKS) + """
SELECT s.contig, s.pos, max(substr(c.bases, CAST(s.pos - c.c_start + 1 AS INTEGER), 1)) AS base
FROM capture_sites s LEFT JOIN chunks c
  ON c.contig = s.contig AND s.pos >= c.c_start AND s.pos < c.c_end
GROUP BY s.contig, s.pos
"""

CATALOGUE_REF_CHECK = _with(RECORDS, CHUNKS) + f"""
, rb AS (
  SELECT file_name, line_no, {_key('contig')} AS key, start_pos, ref,
         unnest(range(0, length(ref))) AS off
  FROM records
), looked AS (
  SELECT rb.file_name, rb.line_no, rb.off,
         bool_or(c.bases IS NOT NULL) AS known,
         bool_or(upper(substr(c.bases, CAST(rb.start_pos + rb.off - c.c_start + 1 AS INTEGER), 1))
                 = upper(substr(rb.ref, CAST(rb.off + 1 AS INTEGER), 1))) AS same
  FROM rb LEFT JOIN chunks c
    ON c.contig = rb.key AND rb.start_pos + rb.off >= c.c_start AND rb.start_pos + rb.off < c.c_end
  GROUP BY rb.file_name, rb.line_no, rb.off
), verdict AS (
  SELECT file_name, line_no, bool_and(known) AS all_known, bool_and(coalesce(same, false)) AS all_same
  FROM looked GROUP BY file_name, line_no
)
SELECT r.file_name, r.line_no, r.contig, r.start_pos, r.ref,
       CASE WHEN r.start_pos IS NULL OR NOT coalesce(v.all_known, true) THEN 'no_reference'
            WHEN coalesce(v.all_same, true) THEN 'match' ELSE 'mismatch' END AS status
FROM records r LEFT JOIN verdict v USING (file_name, line_no)
"""

READ_ALIGNMENTS = f"""
WITH t AS (
  SELECT *,
    (cigar IS NULL OR regexp_full_match(cigar, '(0*[1-9][0-9]*[MIDNSHP=X])+')) AS cigar_ok,
    (flag & 4) = 0 AND contig IS NOT NULL AND start_pos IS NOT NULL AND cigar IS NOT NULL
      AS aligned
  FROM aligned_reads
)
SELECT sample_id, read_group, read_name, flag, contig, start_pos,
       CASE WHEN aligned THEN start_pos + {_span('cigar', 'MDN=X')} END AS end_pos,
       mapq, cigar, seq, aligned
FROM t
WHERE cigar_ok AND (cigar IS NULL OR seq IS NULL OR length(seq) = {_span('cigar', 'MIS=X')})
"""

READS_OVERLAPPING_LOCI = _with(LOCI_ITEMS, CAPTURE_SITES) + f"""
, ar AS (
  SELECT *, {_key('contig')} AS key, start_pos + {_span('cigar', 'MDN=X')} AS end_pos,
         row_number() OVER () AS rid
  FROM aligned_reads
  WHERE (flag & 4) = 0 AND contig IS NOT NULL AND start_pos IS NOT NULL AND cigar IS NOT NULL
), hit AS (
  SELECT DISTINCT ar.rid FROM ar JOIN capture_sites s
    ON s.contig = ar.key AND s.pos >= ar.start_pos AND s.pos < ar.end_pos
)
SELECT sample_id, read_group, read_name, flag, contig, start_pos, mapq, cigar, mate_contig,
       mate_start, insert_size, seq, qual
FROM ar WHERE rid IN (SELECT rid FROM hit)
"""

TARGET_COVERAGE = _with(LOCI_ITEMS, CAPTURE_SITES, READS) + """
, marked AS (
  SELECT contig, pos, CASE WHEN lag(pos) OVER (PARTITION BY contig ORDER BY pos) = pos - 1
                           THEN 0 ELSE 1 END AS brk
  FROM capture_sites
), targets AS (
  SELECT contig, min(pos) AS start_pos, max(pos) + 1 AS end_pos FROM (
    SELECT *, sum(brk) OVER (PARTITION BY contig ORDER BY pos) AS g FROM marked)
  GROUP BY contig, g
), sd AS (
  SELECT r.sample_id, s.contig, s.pos, count(*) AS depth
  FROM capture_sites s JOIN reads r
    ON r.contig = s.contig AND s.pos >= r.start_pos AND s.pos < r.end_pos
  GROUP BY r.sample_id, s.contig, s.pos
), samples AS (SELECT DISTINCT sample_id FROM aligned_reads)
, agg AS (
  SELECT sd.sample_id, t.contig, t.start_pos, count(*) AS covered, sum(depth) AS depth_sum
  FROM sd JOIN targets t ON t.contig = sd.contig AND sd.pos >= t.start_pos AND sd.pos < t.end_pos
  GROUP BY sd.sample_id, t.contig, t.start_pos
)
SELECT s.sample_id, t.contig, t.start_pos, t.end_pos, CAST(t.end_pos - t.start_pos AS BIGINT) AS bases,
       CAST(coalesce(a.covered, 0) AS BIGINT) AS covered,
       coalesce(a.depth_sum, 0) / (t.end_pos - t.start_pos) AS mean_depth
FROM samples s CROSS JOIN targets t
LEFT JOIN agg a ON a.sample_id = s.sample_id AND a.contig = t.contig AND a.start_pos = t.start_pos
"""

CONTIG_NAME_AUDIT = _with(LOCI_ITEMS, RECORDS) + f"""
, names AS (
  SELECT 'reads' AS source, contig FROM aligned_reads WHERE contig IS NOT NULL
  UNION ALL SELECT 'catalogue', contig FROM records
  UNION ALL SELECT 'loci', contig FROM loci_valid
), known AS (SELECT DISTINCT {_key('contig')} AS key FROM contigs)
SELECT source, contig, CAST(count(*) AS BIGINT) AS n,
       bool_or(k.key IS NOT NULL) AS known
FROM names LEFT JOIN known k ON k.key = {_key('names.contig')}
GROUP BY source, contig
"""

PREPROCESS = _with(RECORDS, READS) + f"""
, dict AS (SELECT DISTINCT {_key('contig')} AS key FROM contigs)
, sites AS (
  SELECT DISTINCT {_key('contig')} AS contig, unnest(range(start_pos, end_pos)) AS pos
  FROM alleles WHERE NOT has_int AND end_pos > start_pos
), known_sites AS (SELECT * FROM sites WHERE contig IN (SELECT key FROM dict))
, pd AS (
  SELECT s.contig, s.pos,
         count(*) FILTER (WHERE r.sample_id = '{TUMOR}') AS tumor_depth,
         count(*) FILTER (WHERE r.sample_id = '{NORMAL}') AS normal_depth
  FROM known_sites s JOIN reads r
    ON r.contig = s.contig AND s.pos >= r.start_pos AND s.pos < r.end_pos
  WHERE r.sample_id IN ('{TUMOR}', '{NORMAL}')
  GROUP BY s.contig, s.pos
)
SELECT contig, pos, {_log_r('tumor_depth', 'normal_depth')} AS log_r,
       CAST(tumor_depth AS BIGINT) AS tumor_depth, CAST(normal_depth AS BIGINT) AS normal_depth
FROM pd
"""


APPROX_DEPTH_QUANTILES = _with(LOCI_ITEMS, CAPTURE_SITES, READS) + """
, samples AS (SELECT DISTINCT sample_id FROM aligned_reads)
, sd AS (
  SELECT r.sample_id, s.contig, s.pos, count(*) AS depth
  FROM capture_sites s JOIN reads r
    ON r.contig = s.contig AND s.pos >= r.start_pos AND s.pos < r.end_pos
  GROUP BY r.sample_id, s.contig, s.pos
), full_depth AS (
  SELECT m.sample_id, coalesce(sd.depth, 0) AS depth
  FROM samples m CROSS JOIN capture_sites s
  LEFT JOIN sd ON sd.sample_id = m.sample_id AND sd.contig = s.contig AND sd.pos = s.pos
), ranked AS (
  SELECT sample_id, depth, row_number() OVER (PARTITION BY sample_id ORDER BY depth) AS rk,
         count(*) OVER (PARTITION BY sample_id) AS n
  FROM full_depth
)
SELECT sample_id,
       CAST(min(depth) FILTER (WHERE rk >= greatest(ceil(n * 0.1), 1)) AS BIGINT) AS p10,
       CAST(min(depth) FILTER (WHERE rk >= greatest(ceil(n * 0.5), 1)) AS BIGINT) AS p50,
       CAST(min(depth) FILTER (WHERE rk >= greatest(ceil(n * 0.9), 1)) AS BIGINT) AS p90
FROM ranked GROUP BY sample_id
"""

COHORT_COPY_NUMBER_INPUTS = _with(READS, BLOCKS, RECORDS, SNV, PAIRS) + """
, first_allele AS (
  SELECT contig, pos, arg_min(ref, (file_name, line_no)) AS ref,
         arg_min(alt, (file_name, line_no)) AS alt
  FROM snv GROUP BY contig, pos
),""" + _site_bases("first_allele").strip() + f"""
, per_sample AS (
  SELECT sample_id, contig, pos, count(*) AS depth,
         count(*) FILTER (WHERE base = upper(ref)) AS rc,
         count(*) FILTER (WHERE list_contains(string_split(upper(alt), ','), base)) AS ac
  FROM site_base GROUP BY sample_id, contig, pos
), c AS (
  SELECT p.tumor_sample_id, p.normal_sample_id, s.contig, s.pos,
    sum(CASE WHEN s.sample_id = p.tumor_sample_id THEN depth ELSE 0 END) AS td,
    sum(CASE WHEN s.sample_id = p.normal_sample_id THEN depth ELSE 0 END) AS nd,
    sum(CASE WHEN s.sample_id = p.tumor_sample_id THEN rc ELSE 0 END) AS tr,
    sum(CASE WHEN s.sample_id = p.tumor_sample_id THEN ac ELSE 0 END) AS ta,
    sum(CASE WHEN s.sample_id = p.normal_sample_id THEN rc ELSE 0 END) AS nr,
    sum(CASE WHEN s.sample_id = p.normal_sample_id THEN ac ELSE 0 END) AS na
  FROM pairs p JOIN per_sample s ON s.sample_id IN (p.tumor_sample_id, p.normal_sample_id)
  WHERE p.normal_sample_id IS NOT NULL
  GROUP BY p.tumor_sample_id, p.normal_sample_id, s.contig, s.pos
)
SELECT tumor_sample_id, normal_sample_id, contig, pos, {_log_r('td', 'nd')} AS tumor_log_r,
       0.0 AS normal_log_r,
       CASE WHEN tr + ta > 0 THEN ta / (tr + ta) END AS tumor_baf,
       CASE WHEN nr + na > 0 THEN na / (nr + na) END AS normal_baf
FROM c WHERE td + nd > 0
"""


HETEROZYGOUS_SNP_SITES = _with(READS, BLOCKS, RECORDS, SNV, PAIRS) + """
, first_allele AS (
  SELECT contig, pos, arg_min(ref, (file_name, line_no)) AS ref,
         arg_min(alt, (file_name, line_no)) AS alt
  FROM snv GROUP BY contig, pos
),""" + _site_bases("first_allele").strip() + """
, per_sample AS (
  SELECT sample_id, contig, pos, ref, alt,
         count(*) FILTER (WHERE base = upper(ref)) AS rc,
         count(*) FILTER (WHERE list_contains(string_split(upper(alt), ','), base)) AS ac
  FROM site_base GROUP BY sample_id, contig, pos, ref, alt
), c AS (
  SELECT p.tumor_sample_id, p.normal_sample_id, s.contig, s.pos, s.ref, s.alt,
    CAST(sum(CASE WHEN s.sample_id = p.normal_sample_id THEN rc ELSE 0 END) AS BIGINT) AS nr,
    CAST(sum(CASE WHEN s.sample_id = p.normal_sample_id THEN ac ELSE 0 END) AS BIGINT) AS na,
    CAST(sum(CASE WHEN s.sample_id = p.tumor_sample_id THEN rc ELSE 0 END) AS BIGINT) AS tr,
    CAST(sum(CASE WHEN s.sample_id = p.tumor_sample_id THEN ac ELSE 0 END) AS BIGINT) AS ta
  FROM pairs p JOIN per_sample s ON s.sample_id IN (p.tumor_sample_id, p.normal_sample_id)
  WHERE p.normal_sample_id IS NOT NULL
  GROUP BY p.tumor_sample_id, p.normal_sample_id, s.contig, s.pos, s.ref, s.alt
)
SELECT tumor_sample_id, normal_sample_id, contig, pos, ref, alt, nr AS normal_ref_count,
       na AS normal_alt_count, na / (nr + na) AS normal_baf, tr AS tumor_ref_count,
       ta AS tumor_alt_count, CASE WHEN tr + ta > 0 THEN ta / (tr + ta) END AS tumor_baf
FROM c WHERE nr + na >= 10 AND na / (nr + na) BETWEEN 0.1 AND 0.9
"""


GC_CORRECTED_LOG_RATIOS = _with(LOCI_ITEMS, CAPTURE_SITES, READS, _depth_pair(TUMOR, NORMAL),
                                CHUNKS) + f"""
, marked AS (
  SELECT contig, pos, CASE WHEN lag(pos) OVER (PARTITION BY contig ORDER BY pos) = pos - 1
                           THEN 0 ELSE 1 END AS brk
  FROM capture_sites
), targets AS (
  SELECT contig, min(pos) AS start_pos, max(pos) + 1 AS end_pos FROM (
    SELECT *, sum(brk) OVER (PARTITION BY contig ORDER BY pos) AS g FROM marked)
  GROUP BY contig, g
), segs AS (
  SELECT t.contig, t.start_pos, t.end_pos,
         upper(substr(c.bases, CAST(greatest(t.start_pos, c.c_start) - c.c_start + 1 AS INTEGER),
                      CAST(least(t.end_pos, c.c_end) - greatest(t.start_pos, c.c_start) AS INTEGER)))
           AS seg
  FROM targets t JOIN chunks c
    ON c.contig = t.contig AND c.c_start < t.end_pos AND c.c_end > t.start_pos
), tgc AS (
  SELECT t.contig, t.start_pos, t.end_pos,
         CASE WHEN sum(length(seg) - length(regexp_replace(seg, '[ACGT]', '', 'g'))) > 0
              THEN sum(length(seg) - length(regexp_replace(seg, '[GC]', '', 'g')))
                   / sum(length(seg) - length(regexp_replace(seg, '[ACGT]', '', 'g'))) END AS gc
  FROM targets t LEFT JOIN segs s USING (contig, start_pos, end_pos)
  GROUP BY t.contig, t.start_pos, t.end_pos
), lr AS (
  SELECT p.contig, p.pos, {_log_r('tumor_depth', 'normal_depth')} AS log_r, g.gc,
         CAST(tumor_depth AS BIGINT) AS tumor_depth, CAST(normal_depth AS BIGINT) AS normal_depth
  FROM pair_depth p JOIN tgc g ON g.contig = p.contig AND p.pos >= g.start_pos AND p.pos < g.end_pos
), fit AS (
  SELECT coalesce(covar_pop(log_r, gc) / nullif(var_pop(gc), 0), 0) AS slope,
         coalesce(avg(gc), 0) AS mean_gc
  FROM lr WHERE isfinite(log_r) AND gc IS NOT NULL
)
SELECT contig, pos, log_r, gc,
       CASE WHEN isfinite(log_r) AND gc IS NOT NULL THEN log_r - slope * (gc - mean_gc)
            ELSE log_r END AS corrected_log_r,
       tumor_depth, normal_depth
FROM lr, fit
"""


MARK_DUPLICATES = f"""
WITH counting AS (
  SELECT DISTINCT * FROM aligned_reads
  WHERE contig IS NOT NULL AND start_pos IS NOT NULL AND cigar IS NOT NULL
    AND flag & 4 = 0 AND flag & 256 = 0 AND flag & 2048 = 0
), ends AS (
  SELECT sample_id, read_group, read_name, contig, flag & 16 AS strand,
         CASE WHEN flag & 16 = 0
              THEN start_pos - {_span("regexp_extract(cigar, '^([0-9]+[SH])+')", 'SH')}
              ELSE start_pos + {_span('cigar', 'MDN=X')}
                   + {_span("regexp_extract(cigar, '([0-9]+[SH])+$')", 'SH')} END AS outer_pos,
         coalesce(list_sum(list_transform(string_split(qual, ''), lambda c: ord(c) - 33)), 0) AS quality
  FROM counting
), fragments AS (
  SELECT sample_id, read_group, read_name, sum(quality) AS quality,
         list_sort(list(DISTINCT contig || ' ' || strand || ' ' || outer_pos)) AS ends
  FROM ends GROUP BY ALL
)
SELECT f.sample_id, f.read_group, f.read_name,
       row_number() OVER (PARTITION BY f.sample_id, g.library, f.ends
                          ORDER BY f.quality DESC, f.read_group, f.read_name) > 1 AS duplicate
FROM fragments f LEFT JOIN read_groups g ON g.read_group = f.read_group
"""

CLOSEST_NORMAL = _with(PAIRS) + f"""
, baf AS (SELECT * FROM ({COHORT_ALLELE_FREQUENCY}) WHERE baf IS NOT NULL
), d AS (
  SELECT t.sample_id AS t, n.sample_id AS n, count(*) AS shared, avg(abs(a.baf - b.baf)) AS distance,
         t.patient_id = n.patient_id AS same
  FROM kinds t JOIN baf a ON a.sample_id = t.sample_id
  JOIN baf b ON b.contig = a.contig AND b.pos = a.pos AND b.ref = a.ref AND b.alt = a.alt
  JOIN kinds n ON n.sample_id = b.sample_id
  WHERE t.k = 'tumor' AND n.k = 'normal'
  GROUP BY t.sample_id, n.sample_id, t.patient_id, n.patient_id HAVING count(*) >= 20
), best AS (
  SELECT *, row_number() OVER (PARTITION BY t ORDER BY n) AS r
  FROM (SELECT *, min(distance) OVER (PARTITION BY t) AS least FROM d) WHERE distance - least < 1e-9
)
SELECT k.sample_id AS tumor_sample_id, n AS closest_sample_id, shared, distance, same AS same_patient
FROM kinds k LEFT JOIN best ON best.t = k.sample_id AND r = 1 WHERE k.k = 'tumor'
"""

UNMATCHED_LOG_RATIOS = _with(LOCI_ITEMS, CAPTURE_SITES, READS, PAIRS) + f"""
, sequenced AS (SELECT DISTINCT sample_id FROM reads
), pool AS (SELECT DISTINCT sample_id FROM kinds WHERE k = 'normal' AND sample_id IN (FROM sequenced)
), alone AS (
  SELECT tumor_sample_id FROM pairs
  WHERE tumor_sample_id IN (FROM sequenced)
    AND (normal_sample_id IS NULL OR normal_sample_id NOT IN (FROM sequenced))
), depth AS (
  SELECT r.sample_id, s.contig, s.pos, count(*) AS depth
  FROM capture_sites s JOIN reads r ON r.contig = s.contig AND s.pos >= r.start_pos AND s.pos < r.end_pos
  GROUP BY ALL
), pooled AS (SELECT contig, pos, sum(depth) AS depth FROM depth WHERE sample_id IN (FROM pool) GROUP BY ALL
), grid AS (
  SELECT tumor_sample_id, contig, pos FROM alone, pooled
  UNION SELECT sample_id, contig, pos FROM depth WHERE sample_id IN (FROM alone)
), d AS (
  SELECT g.*, CAST(coalesce(t.depth, 0) AS BIGINT) AS tumor_depth,
         CASE WHEN p.depth IS NULL THEN 0.0 ELSE p.depth / (SELECT count(*) FROM pool) END AS normal_depth
  FROM grid g LEFT JOIN pooled p ON p.contig = g.contig AND p.pos = g.pos
  LEFT JOIN depth t ON t.sample_id = g.tumor_sample_id AND t.contig = g.contig AND t.pos = g.pos
)
SELECT tumor_sample_id, contig, pos, {_log_r('tumor_depth', 'normal_depth')} AS log_r, tumor_depth,
       CAST(normal_depth AS DOUBLE) AS normal_depth
FROM d
"""

GENE_LOG_RATIOS = _with(RECORDS) + f"""
, parts AS (
  SELECT {_key('contig')} AS contig, start_pos, end_pos, unnest(string_split(substr(entry, 10), '|')) AS part
  FROM (SELECT *, unnest(string_split(info, ';')) AS entry FROM alleles) WHERE starts_with(entry, 'GENEINFO=')
), genes AS (
  SELECT contig, TRY_CAST(regexp_extract(part, '^(.*):([0-9]+)$', 2) AS BIGINT) AS gene_id,
         min(regexp_extract(part, '^(.*):([0-9]+)$', 1)) AS symbol, min(start_pos) AS a, max(end_pos) AS b
  FROM parts GROUP BY 1, 2 HAVING gene_id IS NOT NULL
), depths AS (SELECT * FROM ({COHORT_LOG_RATIOS})
), whole AS (SELECT tumor_sample_id, sum(tumor_depth) AS t, sum(normal_depth) AS n FROM depths GROUP BY 1
), per_gene AS (
  SELECT tumor_sample_id, d.contig, gene_id, symbol, count(*) AS sites, CAST(sum(tumor_depth) AS BIGINT) AS tumor_depth,
         CAST(sum(normal_depth) AS BIGINT) AS normal_depth
  FROM depths d JOIN genes g ON g.contig = d.contig AND d.pos >= a AND d.pos < b GROUP BY ALL
)
SELECT p.*, CASE WHEN normal_depth = 0 THEN NULL WHEN tumor_depth = 0 THEN CAST('-inf' AS DOUBLE)
                 ELSE log2((tumor_depth / normal_depth) / (t / n)) END AS log_r
FROM per_gene p JOIN whole USING (tumor_sample_id)
"""

TUMOR_VARIANTS = _with("aligned AS (SELECT DISTINCT * FROM aligned_reads WHERE (flag & 3844) = 0)",
                       READS.replace("FROM aligned_reads", "FROM aligned"), BLOCKS, PAIRS, CHUNKS, """
genome AS (
  SELECT contig, pos, upper(max(base)) AS ref FROM (
    SELECT contig, unnest(range(c_start, c_end)) AS pos, unnest(string_split(bases, '')) AS base FROM chunks)
  GROUP BY contig, pos HAVING ref IN ('A', 'C', 'G', 'T')
)""", _site_bases("genome")) + """
, n AS (
  SELECT sample_id, contig, pos, ref, base, count(*) AS n FROM site_base
  WHERE base IN ('A', 'C', 'G', 'T') GROUP BY ALL
), d AS (SELECT *, CAST(sum(n) OVER (PARTITION BY sample_id, contig, pos) AS BIGINT) AS depth FROM n
), v AS (
  SELECT p.tumor_sample_id, t.contig, t.pos, t.ref, t.base AS alt, t.n AS tumor_alt, t.depth AS tumor_depth,
         coalesce(any_value(o.n) FILTER (WHERE o.base = t.base), 0) AS normal_alt,
         coalesce(max(o.depth), 0) AS normal_depth
  FROM d t JOIN pairs p ON p.tumor_sample_id = t.sample_id
  LEFT JOIN d o ON o.sample_id = p.normal_sample_id AND o.contig = t.contig AND o.pos = t.pos
  WHERE t.base <> t.ref AND t.n >= 3 AND 10 * t.n >= t.depth GROUP BY ALL
)
SELECT *, CASE WHEN normal_alt >= 1 AND 10 * normal_alt >= normal_depth THEN 'inherited'
               WHEN normal_depth >= 8 THEN 'new' ELSE 'undecided' END AS status FROM v
"""

_TUMORS = "(SELECT list(DISTINCT tumor_sample_id ORDER BY tumor_sample_id) FROM inputs)"

COPY_NUMBER_MATRICES = f"""WITH inputs AS ({COHORT_COPY_NUMBER_INPUTS}), long AS (
  UNPIVOT inputs ON tumor_log_r, normal_log_r, tumor_baf, normal_baf INTO NAME matrix VALUE v
), sites AS (SELECT DISTINCT contig, pos, matrix FROM inputs,
  (SELECT unnest(['tumor_log_r', 'normal_log_r', 'tumor_baf', 'normal_baf']) AS matrix)
), cells AS (SELECT *, unnest({_TUMORS}) AS tumor_sample_id FROM sites)
SELECT c.matrix, c.contig, c.pos, list(v ORDER BY tumor_sample_id) AS values
FROM cells c LEFT JOIN long USING (matrix, contig, pos, tumor_sample_id) GROUP BY ALL
"""


def statements() -> dict[str, str]:
    """Every reference statement by job name."""
    return {name.lower(): sql for name, sql in globals().items()
            if name.isupper() and isinstance(sql, str) and sql.lstrip().startswith("WITH")}
