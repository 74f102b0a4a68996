"""Licence notices as published, with the phrases that must stand in a text that bears them."""

from __future__ import annotations

from typing import NamedTuple


class License(NamedTuple):
    """A licence's label, its notice, and key phrases that occur in the notice in this order."""

    label: str
    notice: str
    phrases: tuple[str, ...]


#: Licence names. Each is its own key phrase.
NAMES = tuple(License(label, name, (name,)) for label, name in (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
))

#: Notices that grant a licence, often without naming it, and names of further licences.
NOTICES = (
    License("mit", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software
        """, ("permission is hereby granted, free of charge, to any person obtaining a copy",
              "to deal in the software without restriction")),
    License("apache", """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License.
        """, ("licensed under the apache license", "you may not use this file except in compliance with the license")),
    License("gpl", """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation
        """, ("is free software: you can redistribute it and/or modify it", "gnu general public license as published")),
    License("lgpl", "GNU Lesser General Public License", ("lesser general public license",)),
    License("agpl", "GNU Affero General Public License", ("affero general public license",)),
    License("bsd", """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice
        """, ("redistribution and use in source and binary forms", "must retain the above copyright notice")),
    License("bsd", "Released under the BSD License", ("bsd license",)),
    License("isc", """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.
        """, ("for any purpose with or without fee is hereby granted", "appear in all copies")),
    License("mpl", "Mozilla Public License, v. 2.0", ("mozilla public license",)),
    License("unlicense", "This is free and unencumbered software released into the public domain.",
            ("free and unencumbered software released into the public domain",)),
    License("cc0", "CC0 1.0 Universal", ("cc0 1.0",)),
    License("cc-by", "Licensed under CC BY 4.0", ("cc by 4.0",)),
    License("cc-by", "Creative Commons Attribution 4.0 International", ("creative commons attribution 4.0",)),
    License("cc-by-sa", "Licensed under CC BY-SA 4.0", ("cc by-sa",)),
    License("cc-by-sa", "Creative Commons Attribution-ShareAlike 4.0", ("creative commons attribution-sharealike",)),
    License("cc-by-nc", "Licensed under CC BY-NC 4.0", ("cc by-nc",)),
    License("cc-by-nc", "Creative Commons Attribution-NonCommercial 4.0", ("creative commons attribution-noncommercial",)),
    License("cc-by-nd", "Licensed under CC BY-ND 4.0", ("cc by-nd",)),
    License("cc-by-nd", "Creative Commons Attribution-NoDerivatives 4.0", ("creative commons attribution-noderivatives",)),
)
