"""Standard notice templates for common licenses, keyed by SPDX identifier where one exists.

Matching ignores case and punctuation. A license may have any number of templates.
"""

# Creative Commons license conditions: abbreviation -> full name.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# GNU licenses: identifier -> (name, version).
_GNU = {
    "GPL-2.0": ("General Public", "2"),
    "GPL-3.0": ("General Public", "3"),
    "LGPL-2.1": ("Lesser General Public", "2.1"),
    "LGPL-3.0": ("Lesser General Public", "3"),
    "AGPL-3.0": ("Affero General Public", "3"),
    "GFDL-1.3": ("Free Documentation", "1.3"),
}

NOTICES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "MPL-2.0": (
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "All-Rights-Reserved": ("All rights reserved",),
    **{
        f"CC-{abbreviation}-4.0": (
            f"CC {abbreviation} 4.0",
            f"Creative Commons {full_name} 4.0",
        )
        for abbreviation, full_name in _CREATIVE_COMMONS.items()
    },
    **{
        license_id: (
            f"GNU {name} License, version {version}",
            f"GNU {name} License as published by the Free Software Foundation, either version {version} of the License",
        )
        for license_id, (name, version) in _GNU.items()
    },
}
