"""Plain-Python versions of the packet rules, used by the tests as a brute-force oracle.

They work on one frame at a time and share no code with the Spark
expressions under test.
"""

from __future__ import annotations

import ipaddress


def _u(frame: bytes, pos: int, width: int):
    if pos is None or pos < 0 or len(frame) < pos + width:
        return None
    return int.from_bytes(frame[pos : pos + width], "big")


def decode(frame: bytes, link_type: int) -> dict:
    n = len(frame)
    out = dict(frame_len=n, ip_version=None, l3=None, ihl=None, l4_proto=None, l4=None,
               src_port=None, dst_port=None, payload_len=None, payload_off=None,
               ip_src=None, ip_dst=None, padding=0)
    ver = l3 = None
    if link_type == 1:
        off = 12
        while _u(frame, off, 2) == 0x8100:
            off += 4
        t = _u(frame, off, 2)
        l3 = off + 2
        ver = {0x0800: 4, 0x86DD: 6}.get(t)
    elif link_type == 113:
        t = _u(frame, 14, 2)
        l3 = 16
        ver = {0x0800: 4, 0x86DD: 6}.get(t)
    elif link_type == 101:
        b = _u(frame, 0, 1)
        l3 = 0
        if b is not None and (b >> 4) in (4, 6):
            ver = b >> 4
    if ver is None:
        return out
    out["ip_version"], out["l3"] = ver, l3
    if ver == 4:
        b0 = _u(frame, l3, 1)
        ihl = (b0 & 15) * 4 if b0 is not None else None
        out["ihl"] = ihl
        frag = _u(frame, l3 + 6, 2)
        proto = _u(frame, l3 + 9, 1)
        out["l4_proto"] = proto if (frag is not None and frag & 0x1FFF == 0) else None
        out["l4"] = l3 + ihl if ihl is not None else None
        if n >= l3 + 16:
            out["ip_src"] = str(ipaddress.IPv4Address(frame[l3 + 12 : l3 + 16]))
        if n >= l3 + 20:
            out["ip_dst"] = str(ipaddress.IPv4Address(frame[l3 + 16 : l3 + 20]))
        tl = _u(frame, l3 + 2, 2)
        if tl is not None:
            out["padding"] = max(0, n - (l3 + tl))
    else:
        out["ihl"] = 40
        nxt = _u(frame, l3 + 6, 1)
        if nxt == 0:
            hl = _u(frame, l3 + 41, 1)
            out["l4_proto"] = _u(frame, l3 + 40, 1)
            out["l4"] = l3 + 40 + (hl + 1) * 8 if hl is not None else None
        else:
            out["l4_proto"] = nxt
            out["l4"] = l3 + 40
        if n >= l3 + 24:
            out["ip_src"] = ipaddress.IPv6Address(frame[l3 + 8 : l3 + 24]).compressed
        if n >= l3 + 40:
            out["ip_dst"] = ipaddress.IPv6Address(frame[l3 + 24 : l3 + 40]).compressed
        pl = _u(frame, l3 + 4, 2)
        if pl is not None:
            out["padding"] = max(0, n - (l3 + 40 + pl))
    proto, l4 = out["l4_proto"], out["l4"]
    if proto in (6, 17) and l4 is not None:
        out["src_port"] = _u(frame, l4, 2)
        out["dst_port"] = _u(frame, l4 + 2, 2)
        if proto == 6:
            b = _u(frame, l4 + 12, 1)
            hl = (b >> 4) * 4 if b is not None else None
        else:
            hl = 8
        if hl is not None and n >= l4 + hl:
            out["payload_off"] = l4 + hl
            out["payload_len"] = n - (l4 + hl)
    return out


def size(frame: bytes, link_type: int) -> int:
    d = decode(frame, link_type)
    n = len(frame)
    if link_type == 1:
        h = 14
    elif link_type == 113:
        h = 16
    elif link_type == 101 and d["ip_version"] is not None:
        h = d["ihl"] or 0
    else:
        h = 0
    return max(n - h, 0)


def relevant(frame: bytes, link_type: int) -> bool:
    d = decode(frame, link_type)
    if d["ip_version"] is None:
        return False
    if d["l4_proto"] == 17 and 53 in (d["src_port"], d["dst_port"]):
        return False
    if d["l4_proto"] == 6 and not (d["payload_len"] or 0) > 0:
        return False
    return True


def endpoints(frame: bytes, link_type: int):
    d = decode(frame, link_type)
    if link_type == 1:
        mac = lambda b: ":".join(f"{x:02x}" for x in b) if len(b) == 6 else None
        src, dst = mac(frame[6:12]), mac(frame[0:6])
    else:
        src, dst = d["ip_src"], d["ip_dst"]
    if d["src_port"] is not None and d["dst_port"] is not None:
        src = None if src is None else f"{src}:{d['src_port']}"
        dst = None if dst is None else f"{dst}:{d['dst_port']}"
    return src, dst


def hello(frame: bytes, link_type: int):
    """(kind, names) for a TLS hello on TCP port 443, else None."""
    d = decode(frame, link_type)
    if d["l4_proto"] != 6 or 443 not in (d["src_port"], d["dst_port"]):
        return None
    if not (d["payload_len"] or 0) > d["padding"]:
        return None
    p = d["payload_off"]
    if _u(frame, p, 1) != 22 or _u(frame, p + 5, 1) not in (1, 2):
        return None
    kind = "server" if frame[p + 5] == 2 else "client"
    hs = p + 5
    msg_len = _u(frame, hs + 1, 3)
    if msg_len is None:
        return kind, []
    end = hs + 4 + msg_len
    b = hs + 4
    sid = _u(frame, b + 34, 1)
    if sid is None:
        return kind, []
    c = b + 35 + sid
    if kind == "server":
        ext_len_at = c + 3
    else:
        cs = _u(frame, c, 2)
        if cs is None:
            return kind, []
        c2 = c + 2 + cs
        cm = _u(frame, c2, 1)
        if cm is None:
            return kind, []
        ext_len_at = c2 + 1 + cm
    if ext_len_at + 2 > end:
        return kind, []
    ext_len = _u(frame, ext_len_at, 2)
    if ext_len is None:
        return kind, []
    pos = ext_len_at + 2
    ext_end = min(pos + ext_len, end)
    names = []
    while pos + 4 <= ext_end:
        et, el = _u(frame, pos, 2), _u(frame, pos + 2, 2)
        if et is None or el is None:
            break
        if et == 16:
            lst = _u(frame, pos + 4, 2)
            if lst is None:
                break
            q = pos + 6
            lend = min(q + lst, pos + 4 + el, len(frame))
            while q < lend:
                ln = frame[q]
                if q + 1 + ln > lend:
                    break
                names.append(frame[q + 1 : q + 1 + ln].decode("latin-1"))
                q += 1 + ln
            break
        pos += 4 + el
    return kind, names


def tls_flags(frame: bytes, link_type: int):
    d = decode(frame, link_type)
    has_tls = (
        d["l4_proto"] == 6
        and 443 in (d["src_port"], d["dst_port"])
        and (d["payload_len"] or 0) > d["padding"]
    )
    h = hello(frame, link_type)
    h1 = h2 = False
    if h is not None and h[0] == "server":
        h1 = any(x.startswith("http/1") for x in h[1])
        h2 = any("h2" in x for x in h[1])
    return bool(has_tls), h1, h2


def header_and_body(frame: bytes, link_type: int) -> tuple[bytes, bytes]:
    d = decode(frame, link_type)
    end = d["l3"] + (d["ihl"] or 0)
    return frame[d["l3"] : end], frame[end:]


def with_zeros(data: bytes, start: int, mask: bytes) -> bytes:
    """``data`` with ``mask`` written from ``start`` on, as far as it reaches."""
    return bytes(mask[i - start] if start <= i < start + len(mask) else b for i, b in enumerate(data))


def masked_header(frame: bytes, link_type: int) -> bytes:
    header, _ = header_and_body(frame, link_type)
    if decode(frame, link_type)["ip_version"] == 4:
        return with_zeros(header, 12, bytes(8))
    return with_zeros(header, 8, bytes(15) + b"\x01" + bytes(15) + b"\x01")


def transport_start(frame: bytes, link_type: int):
    """Where the transport header begins in the body; None if the frame ends before that is known."""
    d = decode(frame, link_type)
    return None if d["l4"] is None else d["l4"] - d["l3"] - (d["ihl"] or 0)


def masked_body(frame: bytes, link_type: int) -> bytes:
    _, body = header_and_body(frame, link_type)
    start = transport_start(frame, link_type)
    tcp_udp = decode(frame, link_type)["l4_proto"] in (6, 17)
    return with_zeros(body, start, bytes(4)) if tcp_udp and start is not None else body


def udp_aligned(frame: bytes, link_type: int, body: bytes) -> bytes:
    if decode(frame, link_type)["l4_proto"] != 17:
        return body
    start = transport_start(frame, link_type)
    udp = b"" if start is None else body[start:]
    return udp[:8] + bytes(12) + udp[8:] if len(udp) >= 8 else udp


def byte_vector(frame: bytes, link_type: int, mask_ip=True, mask_port=True) -> bytes:
    header, body = header_and_body(frame, link_type)
    header = masked_header(frame, link_type) if mask_ip else header
    body = masked_body(frame, link_type) if mask_port else body
    v = header + udp_aligned(frame, link_type, body)
    return v[:1500] + bytes(max(0, 1500 - len(v)))
