"""Value domains and output formats for access log fields."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.clock import calendar_text
from logloom.functions.domains import (
    AddressRange,
    Choice,
    Constant,
    Domain,
    IntegerRange,
    Joined,
    Letters,
    Word,
)

_REMOTE_ADDRESS = AddressRange("11.0.0.0", "191.167.255.255")
_BYTE_COUNT = IntegerRange(0, 65535)
_SENTENCE = Word("Sentence")
_FULL_NAME = Joined(Word("Lastnames"), " ", Word("Firstnames"))
_HOST = Joined(
    "www.",
    Letters(ascii_lowercase, 3, 8),
    ".",
    Choice("com", "edu.cn", "org", "xyz", "net"),
)

# The value domain of each field in a synthetic request. The timestamp is generated separately.
FIELD_DOMAINS: dict[str, Domain] = {
    "remote_ip": _REMOTE_ADDRESS,
    "local_ip": AddressRange("192.168.0.0", "192.168.255.255"),
    "response_bytes": _BYTE_COUNT,
    "response_bytes_clf": _BYTE_COUNT,
    "cookie": Letters(ascii_uppercase, 1, 15),
    "duration_ms": IntegerRange(10, 30000),
    "env_value": Constant("UTF-8"),
    "file_name": Joined(
        Word("Englishwords", "Englishwords_lower"),
        Choice(".txt", ".html", ".css", ".js", ".docx", ".java"),
    ),
    "remote_host": _REMOTE_ADDRESS,
    "protocol": Choice("http", "https", "ftp"),
    "request_header": _SENTENCE,
    "keepalives": IntegerRange(0, 10000, data_type="int"),
    "logname": _FULL_NAME,
    "request_method": Choice(
        "OPTIONS", "GET", "HEAD", "POST", "PUT", "DELETE", "TRACE", "CONNECT"
    ),
    "note": _SENTENCE,
    "response_header": _SENTENCE,
    "port": IntegerRange(20, 5000, data_type="int"),
    "pid": IntegerRange(1000, 65535, data_type="int"),
    "query_string": _SENTENCE,
    "request_line": _SENTENCE,
    "handler_name": _SENTENCE,
    "status": IntegerRange(200, 206, data_type="int"),
    "first_status": IntegerRange(400, 417, data_type="int"),
    "serve_time": IntegerRange(0, 600, data_type="int"),
    "remote_user": _FULL_NAME,
    "url": _REMOTE_ADDRESS,
    "server_name": _HOST,
    "server_authority": Joined(_HOST, ":80"),
    "connection_status": Choice("X", "+", "-"),
    "bytes_received": _BYTE_COUNT,
    "bytes_sent": _BYTE_COUNT,
    "request_trailer": _SENTENCE,
    "response_trailer": _SENTENCE,
}


@dataclass(frozen=True)
class FieldFormat:
    """An output format for a field: an optional conversion followed by an optional unit suffix."""

    field: str
    unit: str = ""
    convert: Callable[[Column], Column] | None = None

    def text(self, value: Column) -> Column:
        converted = self.convert(value) if self.convert else value
        return (
            F.concat(converted, F.lit(self.unit))
            if self.unit
            else converted.cast("string")
        )


# The output format of each template directive. A key with a modifier or an argument takes
# precedence over the bare directive, and empty braces match any other argument.
FIELD_FORMATS: dict[str, FieldFormat] = {
    "a": FieldFormat("remote_ip"),
    "A": FieldFormat("local_ip"),
    "B": FieldFormat("response_bytes", "Bytes"),
    "b": FieldFormat("response_bytes", "Bytes", F.nullifzero),
    "C": FieldFormat("cookie"),
    "D": FieldFormat("duration_ms", "ms"),
    "e": FieldFormat(
        "env_value", convert=lambda value: F.coalesce(value, F.lit("null"))
    ),
    "f": FieldFormat("file_name"),
    "h": FieldFormat("remote_host"),
    "H": FieldFormat("protocol"),
    "i": FieldFormat("request_header"),
    "k": FieldFormat("keepalives", "(alives)"),
    "l": FieldFormat("logname"),
    "m": FieldFormat("request_method"),
    "n": FieldFormat("note"),
    "o": FieldFormat("response_header"),
    "p": FieldFormat("port"),
    "P": FieldFormat("pid"),
    "q": FieldFormat("query_string"),
    "r": FieldFormat("request_line"),
    "R": FieldFormat("handler_name"),
    "s": FieldFormat("first_status"),
    ">s": FieldFormat("status"),
    "t": FieldFormat("ts", convert=calendar_text),
    "{sec}t": FieldFormat("ts", convert=F.unix_seconds),
    "{usec}t": FieldFormat("ts", convert=lambda ts: F.unix_millis(ts) * 1000),
    "{}t": FieldFormat("ts", convert=F.unix_millis),
    "T": FieldFormat("serve_time"),
    "{ms}T": FieldFormat(
        "serve_time", convert=lambda seconds: seconds.cast("bigint") * 1000
    ),
    "{us}T": FieldFormat(
        "serve_time", convert=lambda seconds: seconds.cast("bigint") * 1000000
    ),
    "u": FieldFormat("remote_user"),
    "U": FieldFormat("url"),
    "v": FieldFormat("server_name"),
    "V": FieldFormat("server_authority"),
    "X": FieldFormat("connection_status"),
    "I": FieldFormat("bytes_received", "Bytes"),
    "O": FieldFormat("bytes_sent", "Bytes"),
    "ti": FieldFormat("request_trailer"),
    "to": FieldFormat("response_trailer"),
}

DIRECTIVES = tuple(name for name in FIELD_FORMATS if name.isalpha())
DIRECTIVES_WITH_ARGUMENT = ("C", "e", "i", "n", "o", "p", "P", "t", "T", "ti", "to")

# Apache's combined log format, and a format that uses every directive.
COMBINED_FORMAT = (
    r'"%h %l %u %t \"%r\" %>s %b \"%{Referer}i\" \"%{User-agent}i\"" combined'
)
FULL_FORMAT = (
    r'"%a %A %B %b %{cookie}C %D %{file.encoding}e %f %h %H \"%{header}i\" %k \"%l\" \"%m\" '
    r"\"%n\" \"%o\" %p %P \"%q\" \"%r\" \"%R\" %>s %{sec}t %{usec}t \"%t\" %{us}T \"%u\" "
    r'%U %v %V %X %I %O \"%{VARNAME}^ti\" \"%{VARNAME}^to\" \"%-{format}h\"" full'
)
