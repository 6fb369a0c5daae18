"""Templates for common license notices, written in the markup defined in ``licenses``.

The template text comes from the licenses' public names and standard notices.
"""

from colophon.llm.licenses import Template

# Short literal phrases, with no optional regions or placeholders.
PHRASE_TEMPLATES = (
    Template("mit-phrase", "mit", "under the MIT License"),
    Template("apache-phrase", "apache-2", "Apache License, Version 2"),
    Template("cc-by-nc-phrase", "cc-by-nc", "CC BY-NC"),
)

_FSF_CLAUSE = "[as published by the Free Software Foundation] [either]"
_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    {bullet:0-1} Redistributions of source code must retain the [above] copyright notice, this list
    of conditions and the following disclaimer.
    {bullet:0-1} Redistributions in binary form must reproduce the [above] copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution."""

NOTICE_TEMPLATES = (
    Template(
        "mit-grant",
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of
        {work:1-8} [and associated documentation files] [(the "Software")], to deal in {work:1-3}
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies [of the Software]""",
    ),
    Template(
        "apache-notice",
        "apache-2",
        """Licensed [to {licensee:1-8}] under the Apache [Software] License, [Version] 2.0
        [(the "License"); you may not use {work:1-3} except in compliance with the License]""",
    ),
    Template("bsd-conditions", "bsd", _BSD_CONDITIONS),
    Template(
        "bsd-3-conditions",
        "bsd-3",
        _BSD_CONDITIONS
        + """ {bullet:0-1} Neither the name of {holder:1-12} nor the names of [its] contributors may
        be used to endorse or promote products derived from this software without specific prior
        written permission.""",
    ),
    Template(
        "isc-grant",
        "isc",
        """Permission to use, copy, modify, and[/or] distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    ),
    Template(
        "gpl-2-name", "gpl-2", f"GNU General Public License {_FSF_CLAUSE} version 2"
    ),
    Template(
        "gpl-3-name", "gpl-3", f"GNU General Public License {_FSF_CLAUSE} version 3"
    ),
    Template("lgpl-name", "lgpl", f"GNU Lesser General Public License {_FSF_CLAUSE}"),
    Template("agpl-name", "agpl", f"GNU Affero General Public License {_FSF_CLAUSE}"),
    Template("mpl-name", "mpl-2", "Mozilla Public License, [v.] [Version] 2.0"),
    Template(
        "unlicense-dedication",
        "unlicense",
        "This is free and unencumbered {work:1-3} released into the public domain.",
    ),
    Template("cc0-name", "cc0", "CC0 1.0 [Universal] [Public Domain Dedication]"),
    Template(
        "cc-by-name",
        "cc-by",
        "Creative Commons Attribution 4.0 [International] [License]",
    ),
    Template("cc-by-short", "cc-by", "CC BY 4.0"),
    Template(
        "cc-by-sa-name", "cc-by-sa", "Creative Commons Attribution-ShareAlike [4.0]"
    ),
    Template("cc-by-sa-short", "cc-by-sa", "CC BY-SA [4.0]"),
    Template(
        "cc-by-nc-name", "cc-by-nc", "Creative Commons Attribution-NonCommercial [4.0]"
    ),
    Template("rights-reserved", "all-rights-reserved", "All rights [are] reserved"),
)
