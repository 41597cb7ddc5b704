"""Wording of common licence notices and grants, by SPDX identifier. A licence may have several.

Words in square brackets tell a licence from its relatives and other versions: they must stand in a text as they are.
"""

_GNU = (("AGPL", "GNU Affero General Public License", ("3",)), ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
        ("LGPL", "GNU Library General Public License", ("2",)), ("GPL", "GNU General Public License", ("2", "3")))
_COMMONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-ND", "Attribution-NoDerivs"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs"))
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met")
_BSD_CONDITIONS = (
    f"{_BSD}: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")


def _gnu(short: str, name: str, version: str) -> list[tuple[str, str]]:
    spdx = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
    grant = "This program is free software: you can redistribute it and/or modify it under the terms of the"
    return [(spdx, text) for text in (
        f"This work is licensed under the [{name}, version {version}]",
        f"This work is licensed under the [{name} v{version}]",
        f"{grant} [{name}] as published by the Free Software Foundation, either [version {version}] of the License",
        f"{grant} [{name} version {version}] as published by the Free Software Foundation")]


NOTICES: tuple[tuple[str, str], ...] = (
    ("Apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    ("Apache-2.0", "Licensed under the [Apache License 2.0]"),
    ("Apache-2.0", "Licensed under the [Apache License, Version 2.0] (the License); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the [MIT License]"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the Software), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "[hereby granted. THE SOFTWARE IS PROVIDED]"),
    ("BSD-2-Clause OR BSD-3-Clause", _BSD),  # both begin so
    ("BSD-2-Clause", f"{_BSD_CONDITIONS} [THIS SOFTWARE IS PROVIDED]"),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS} [Neither the name] of the copyright holder nor the names of its contributors may be "
                     "used to endorse or promote products derived from this software"),
    ("BSD-2-Clause", "Released under the [BSD 2-Clause] License"),
    ("BSD-3-Clause", "Released under the [BSD 3-Clause] License"),
    *(notice for short, name, versions in _GNU for version in versions for notice in _gnu(short, name, version)),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]"),
    ("MPL-1.1", "The contents of this file are subject to the [Mozilla Public License Version 1.1]"),
    ("EPL-2.0", "made available under the terms of the [Eclipse Public License 2.0]"),
    ("EPL-2.0", "made available under the terms of the [Eclipse Public License v2.0]"),
    ("EPL-1.0", "made available under the terms of the [Eclipse Public License v1.0]"),
    ("BSL-1.0", "Distributed under the [Boost Software License, Version 1.0]"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
             "to alter it and redistribute it freely, subject to the following restrictions"),
    *((f"CC-{short}-{version}", text) for short, name in _COMMONS for version in ("3.0", "4.0") for text in (
        f"Licensed under [CC {short} {version}]",
        f"This work is licensed under a Creative [Commons {name} {version}] International License")),
    ("CC0-1.0", "Licensed under [CC0 1.0]"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
                "this work"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("LicenseRef-All-Rights-Reserved", "[All rights reserved]"),
)
