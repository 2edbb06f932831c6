"""Block-compressed text files: the same numbered lines however blocks and splits fall."""

from __future__ import annotations

import random
import struct
import zlib

import pytest
from locusdepth.sources.text import read_vcf_files


def block(data: bytes) -> bytes:
    """One BGZF block; an empty one ends a file."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    packed = packer.compress(data) + packer.flush()
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x06\0BC\x02\0" + struct.pack("<H", len(packed) + 25)
    return head + packed + struct.pack("<II", zlib.crc32(data), len(data))


def write(path: str, text: bytes, rng: random.Random, largest: int) -> int:
    out, at = [], 0
    while at < len(text):
        size = rng.randint(1, largest)
        out.append(block(text[at:at + size]))
        at += size
        if rng.random() < 0.05:
            out.append(block(b""))
    data = b"".join(out) + block(b"")
    with open(path, "wb") as f:
        f.write(data)
    return len(data)


def test_compressed_catalogues_equal_plain_ones(spark, scratch):
    text = b"##meta\n1\t5\n\n2\t6\n"
    write(f"{scratch}/x.vcf.gz", text, random.Random(1), 5)
    one_task, shared = (sorted(map(tuple, read_vcf_files(spark, scratch, block_compressed=b).collect())) for b in (False, True))
    assert one_task == shared == [("x.vcf.gz", i + 1, v) for i, v in enumerate(text.decode().split("\n")[:-1])]
