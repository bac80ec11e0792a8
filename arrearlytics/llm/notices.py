"""Wordings of the notices of common public licences, by licence and version.

Wordings that differ between versions or families are written out for every
one of them, so that a notice always agrees best with its own licence.  Wordings
without a version are short, so that any with a version agrees in more words.
"""

from __future__ import annotations

_GNU = {"gpl": ("GNU General Public License", ("1.0", "2.0", "3.0")),
        "lgpl": ("GNU Lesser General Public License", ("2.0", "2.1", "3.0")),
        "agpl": ("GNU Affero General Public License", ("1.0", "3.0"))}
_FREE = "This program is free software: you can redistribute it and/or modify it under the terms of the"
_FOUNDATION = "as published by the Free Software Foundation"
_SOURCE_FORM = "This Source Code Form is subject to the terms of the"
_TAG = "SPDX-License-Identifier:"

_CC_KINDS = {
    "by": ("Attribution",),
    "by-sa": ("Attribution-ShareAlike", "Attribution-Share Alike"),
    "by-nd": ("Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"),
    "by-nc": ("Attribution-NonCommercial", "Attribution-Noncommercial"),
    "by-nc-sa": ("Attribution-NonCommercial-ShareAlike", "Attribution-Noncommercial-Share Alike"),
    "by-nc-nd": ("Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs",
                 "Attribution-Noncommercial-No Derivative Works"),
}


def _gnu() -> dict[str, tuple[str, ...]]:
    found = {}
    for short, (name, versions) in _GNU.items():
        found[short] = (name, f"under the {short}", f"GNU {short}")
        if short != "gpl":
            found[f"{short}-text"] = (f"{_FREE} {name} {_FOUNDATION}",)
        for full in versions:
            v = full.removesuffix(".0")
            wordings = [f"{_TAG} {short}-{full}"]
            for called in (name, "GNU Library General Public License") if short == "lgpl" else (name,):
                wordings += [
                    f"This work is licensed under the {called}, version {v}", f"{called}, version {v}", f"{called} v{v}",
                    f"{called} v. {v}", f"{called} {v}", f"version {v} of the {called}",
                    f"{_FREE} {called} {_FOUNDATION}, either version {v} of the License",
                    f"{_FREE} {called} {_FOUNDATION}, version {v} of the License",
                    f"{_FREE} {called} version {v} {_FOUNDATION}", f"{_FREE} {called} v{v} {_FOUNDATION}"]
            wordings += [f"{before} {short}{between}{v}" for before in ("GNU", "under the", "licensed under")
                         for between in ("v", " v", " version ", " ", "-")]
            found[f"{short}-{full}"] = tuple(wordings)
    return found


def _creative_commons() -> dict[str, tuple[str, ...]]:
    found = {}
    for kind, names in _CC_KINDS.items():
        found[f"cc-{kind}"] = tuple(f"Creative Commons {name} License" for name in names)
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            found[f"cc-{kind}-{v}"] = (
                f"Licensed under CC {kind} {v}", f"CC {kind} {v}", f"creativecommons.org/licenses/{kind}/{v}",
                *(wording for name in names for wording in (
                    f"This work is licensed under a Creative Commons {name} {v} International License",
                    f"Creative Commons {name} {v}", f"Creative Commons {name} License {v}",
                    f"Creative Commons {name} License, Version {v}",
                    f"Creative Commons {name} International {v}")))
    return found


def _versions(licence: str, versions: tuple[str, ...], *wordings: str) -> dict[str, tuple[str, ...]]:
    return {f"{licence}-{v}": tuple(w.format(v=v) for w in (*wordings, f"{_TAG} {licence}-{{v}}")) for v in versions}


#: A wording, or several, for each licence. Names that end in -text stand for passages that give no version.
NOTICES: dict[str, str | tuple[str, ...]] = {
    **_versions("apache", ("1.0", "1.1", "2.0"), "Licensed under the Apache License, Version {v}",
                "Apache License, Version {v}", "Apache License {v}", "Apache License v{v}", "Apache Software License {v}",
                "Apache Software License, Version {v}", "under the Apache {v}", "under Apache {v}",
                "apache.org/licenses/LICENSE-{v}"),
    "apache": ("the Apache License", "the Apache Software License"),
    "mit": ("Released under the MIT License", "Licensed under the MIT License", "under the MIT License",
            "under the terms of the MIT License", "under MIT License", "under an MIT License", "under the MIT Licence",
            "The MIT License (MIT)", "MIT License Copyright", "opensource.org/licenses/MIT", f"{_TAG} MIT"),
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files",
    "bsd": ("under the BSD License", "under a BSD License", "under a BSD-style license", "under the terms of the BSD License"),
    "bsd-text": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                "provided that the following conditions are met",
    "bsd-2-clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", f"{_TAG} BSD-2-Clause"),
    "bsd-3-clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License",
                     f"{_TAG} BSD-3-Clause",
                     "nor the names of its contributors may be used to endorse or promote products derived from this "
                     "software without specific prior written permission"),
    "isc": ("under the ISC License", f"{_TAG} ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    "0bsd": (f"{_TAG} 0BSD", "BSD Zero Clause License",
             "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted. THE SOFTWARE IS PROVIDED AS IS AND THE AUTHOR DISCLAIMS ALL WARRANTIES"),
    **_gnu(),
    "gpl-text": f"{_FREE} GNU General Public License {_FOUNDATION}",
    "gfdl": ("GNU Free Documentation License",),
    **_versions("mpl", ("1.0", "1.1", "2.0"), f"{_SOURCE_FORM} Mozilla Public License, v. {{v}}",
                "Mozilla Public License, v. {v}", "Mozilla Public License, Version {v}", "Mozilla Public License {v}",
                "Mozilla Public License v{v}"),
    "mpl": ("Mozilla Public License",),
    **_versions("epl", ("1.0", "2.0"), "Eclipse Public License, v. {v}", "Eclipse Public License v{v}",
                "Eclipse Public License, Version {v}", "Eclipse Public License {v}"),
    "bsl-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0", f"{_TAG} BSL-1.0",
                "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                "software and accompanying documentation covered by this license"),
    "zlib": ("under the zlib license", f"{_TAG} Zlib",
             "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
             "and to alter it and redistribute it freely, subject to the following restrictions"),
    "unlicense": ("This is free and unencumbered software released into the public domain", "under the Unlicense license",
                  f"{_TAG} Unlicense"),
    **_creative_commons(),
    "cc0": ("This work has been dedicated to the public domain under CC0 1.0 Universal", "CC0 1.0 Universal",
            "under CC0 1.0", "creativecommons.org/publicdomain/zero/1.0", f"{_TAG} CC0-1.0"),
}
