"""Standard licence texts and file headers, each with the phrase that must stand
word for word.  Licences too long for a template are known by their titles and
by the headers that they ask for."""

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions: The above copyright notice and this permission notice shall be
included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS",
WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear in
all copies."""
BOOST = """Permission is hereby granted, free of charge, to any person or organization obtaining a copy
of the software and accompanying documentation covered by this license (the "Software") to use,
reproduce, display, distribute, execute, and transmit the Software"""
ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will
the authors be held liable for any damages arising from the use of this software. Permission is granted
to anyone to use this software for any purpose, including commercial applications, and to alter it and
redistribute it freely, subject to the following restrictions"""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
of the MPL was not distributed with this file, You can obtain one at"""
GNU = """you can redistribute it and/or modify it under the terms of the {0} as published by the Free
Software Foundation, {1} of the License"""
GNU_KEY = "{0} as published by the Free Software Foundation, {1} of the License"
GNU_LICENSES = [
    ("gpl-2", "GNU General Public License", "2"), ("gpl-3", "GNU General Public License", "3"),
    ("lgpl-2", "GNU Library General Public License", "2"),
    ("lgpl-2", "GNU Lesser General Public License", "2"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3", "GNU Lesser General Public License", "3"),
    ("agpl-3", "GNU Affero General Public License", "3"),
]
CREATIVE_COMMONS = {
    "cc-by": "Attribution", "cc-by-sa": "Attribution-ShareAlike", "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial", "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
IDENTIFIERS = {
    "mit": "MIT", "apache-2": "Apache-2.0", "gpl-2": "GPL-2.0", "gpl-3": "GPL-3.0",
    "lgpl-2.1": "LGPL-2.1", "lgpl-3": "LGPL-3.0", "agpl-3": "AGPL-3.0", "mpl-2": "MPL-2.0",
    "bsd": "BSD", "isc": "ISC", "unlicense": "Unlicense",
}

#: Label, text and key phrase.
TEXTS = [
    ("mit", MIT, "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
                 " software and associated documentation files"),
    ("isc", ISC, "for any purpose with or without fee is hereby granted, provided that the above copyright"
                 " notice and this permission notice appear in all copies"),
    ("boost-1", BOOST, "to any person or organization obtaining a copy of the software and accompanying"
                       " documentation covered by this license"),
    ("zlib", ZLIB, "In no event will the authors be held liable for any damages arising from the use of"
                   " this software"),
    ("mpl-2", MPL, "Mozilla Public License, v. 2.0"),
    ("lgpl-2.1", "GNU Lesser General Public License Version 2.1, February 1999",
     "GNU Lesser General Public License Version 2.1"),
    *[(label, GNU.format(name, part), GNU_KEY.format(name, part))
      for label, name, version in GNU_LICENSES
      for part in (f"either version {version}", f"version {version}")],
    *[(label, text, text) for label, name in CREATIVE_COMMONS.items()
      for text in (f"Creative Commons {name} 4.0", f"Creative Commons {name} 3.0")],
    *[(label, f"SPDX-License-Identifier: {name}", f"SPDX-License-Identifier: {name}")
      for label, name in IDENTIFIERS.items()],
]
